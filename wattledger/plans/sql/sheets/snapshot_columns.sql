-- The columns of every snapshot.
SELECT snapshot_id, portfolio_id, sheet_name,
       snapshot_id IN (SELECT snapshot_id FROM current_snapshots) AS is_current,
       generate_subscripts(sheet_columns, 1)::INT AS column_pos,
       unnest(sheet_columns, max_depth := 2)
FROM sheet_snapshots
