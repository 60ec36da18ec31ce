SELECT r.portfolio_id, r.row_pos AS template_idx, r.row_id,
       CASE WHEN r.row_pos IN (1, 3, 13) THEN 1 WHEN r.row_pos <= 22 THEN 2 END AS outline_level,
       CASE WHEN r.row_pos = 2 THEN 1 WHEN r.row_pos BETWEEN 4 AND 12 THEN 3
            WHEN r.row_pos BETWEEN 14 AND 22 THEN 13 END AS phase_idx,
       coalesce(r.indent, 0) AS indent, coalesce(len(r.cells), 0)::INT AS cell_count,
       n.raw_value AS task_name
FROM snapshot_rows r
LEFT JOIN (SELECT * FROM snapshot_cells WHERE title = 'Claim / Task Name') n
    USING (snapshot_id, row_id)
WHERE r.is_current AND r.sheet_name = 'Task Template'
