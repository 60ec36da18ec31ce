-- The retry requests, without the text of their payloads.
WITH trackers AS (
    SELECT portfolio_id, sheet_id, fetched_at AS run_at
    FROM current_snapshots WHERE sheet_name = 'Claim Tracker'
), cells AS (
    SELECT portfolio_id, template_idx, count(*)::INT AS cell_count FROM template_cells GROUP BY ALL
)
SELECT portfolio_id, run_at, write_kind, claim_id, template_idx, retry_no,
       CASE WHEN t.sheet_id IS NULL THEN 'other_run' WHEN o.send_state IS NULL THEN 'unplanned'
            WHEN o.parent_row_id IS NULL THEN 'blocked' ELSE 'ready' END AS retry_state,
       if(retry_state = 'ready', t.sheet_id, NULL) AS sheet_id,
       if(retry_state = 'ready', o.parent_row_id, NULL) AS parent_row_id,
       if(retry_state = 'ready', coalesce(c.cell_count, 0), NULL) AS cell_count
FROM requeue_failed
LEFT JOIN trackers t USING (portfolio_id, run_at)
LEFT JOIN task_outbox o USING (portfolio_id, claim_id, write_kind, template_idx)
LEFT JOIN cells c USING (portfolio_id, template_idx)
