WITH wanted AS (
    SELECT *, if(outline_level = 1, 'phase', 'task') AS write_kind
    FROM subtask_rows JOIN ready_portfolios USING (portfolio_id)
), phases AS (
    SELECT portfolio_id, run_at, claim_id, template_idx AS phase_idx, new_row_id AS phase_row_id
    FROM final_answers WHERE write_kind = 'phase' AND ok
)
SELECT portfolio_id, claim_id, template_idx, write_kind,
       if(write_kind = 'phase', claim_row_id, phase_row_id) AS parent_row_id,
       CASE WHEN a.ok THEN 'done' WHEN parent_row_id IS NULL THEN 'blocked'
            WHEN a.ack_id IS NOT NULL THEN 'failed' ELSE 'ready' END AS send_state,
       if(a.ok, a.new_row_id, NULL) AS new_row_id
FROM wanted
LEFT JOIN final_answers a USING (portfolio_id, run_at, claim_id, write_kind, template_idx)
LEFT JOIN phases USING (portfolio_id, run_at, claim_id, phase_idx)
