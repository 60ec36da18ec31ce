-- The rows of every snapshot.
SELECT snapshot_id, portfolio_id, sheet_name,
       snapshot_id IN (SELECT snapshot_id FROM current_snapshots) AS is_current,
       generate_subscripts(sheet_rows, 1)::INT AS row_pos,
       unnest(sheet_rows, max_depth := 2)
FROM sheet_snapshots
