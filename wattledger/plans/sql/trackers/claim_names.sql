SELECT r.portfolio_id, r.row_id, r.claim_id,
       CASE WHEN coalesce(r.claim_id, '') IN ('', '0') THEN ''
            ELSE concat(r.site, ' -  ', a.shown_text) END AS claim_name,
       r.task_name AS shown_name,
       coalesce(r.task_name, '') <> claim_name AS is_stale
FROM tracker_rows r
LEFT JOIN (SELECT * FROM tracker_cells WHERE title = 'Accident Description') a
    USING (portfolio_id, row_id)
WHERE r.parent_id IS NULL
