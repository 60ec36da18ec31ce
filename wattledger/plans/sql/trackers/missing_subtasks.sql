WITH names AS (
    SELECT portfolio_id, parent_id, raw_value AS task_name
    FROM tracker_cells WHERE title = 'Claim / Task Name'
), present AS (
    SELECT portfolio_id, parent_id AS first_row_id, task_name FROM names
    UNION
    SELECT n.portfolio_id, p.parent_id, n.task_name
    FROM names n JOIN tracker_rows p ON p.portfolio_id = n.portfolio_id AND p.row_id = n.parent_id
)
SELECT portfolio_id, claim_id, template_idx, first_row_id AS claim_row_id, outline_level, phase_idx,
       task_name
FROM sheet_claim_keys JOIN template_outline USING (portfolio_id)
ANTI JOIN present USING (portfolio_id, first_row_id, task_name)
WHERE sheet_role = 'tracker' AND outline_level IS NOT NULL AND task_name IS NOT NULL
