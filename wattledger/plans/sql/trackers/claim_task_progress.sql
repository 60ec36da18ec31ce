WITH leaves AS (
    SELECT r.portfolio_id, unnest(t.row_path[:-2]) AS row_id,
           coalesce(r.task_status = 'Complete', false) AS complete,
           CASE WHEN regexp_full_match(r.due_text, '\d{4}-\d\d-\d\d') AND r.due_text >= '0001'
                THEN try_cast(r.due_text AS DATE) END AS due
    FROM tracker_rows r JOIN tracker_tree t USING (portfolio_id, row_id)
    ANTI JOIN tracker_rows c ON c.portfolio_id = r.portfolio_id AND c.parent_id = r.row_id
    WHERE t.depth > 0
)
SELECT portfolio_id, row_id, claim_id, depth, count(*) AS leaf_count,
       count(*) FILTER (complete) AS complete_count,
       count(*) FILTER (complete) / count(*) AS complete_share,
       min(due) FILTER (NOT complete) AS next_due
FROM leaves JOIN tracker_tree USING (portfolio_id, row_id)
GROUP BY ALL
