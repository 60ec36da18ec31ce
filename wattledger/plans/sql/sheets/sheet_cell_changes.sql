WITH pairs AS (
    SELECT snapshot_id, portfolio_id,
           lag(snapshot_id) OVER (PARTITION BY portfolio_id, sheet_id
                                  ORDER BY fetched_at, snapshot_id) AS previous_snapshot_id
    FROM sheet_snapshots
    QUALIFY previous_snapshot_id IS NOT NULL
), compared AS (
    SELECT p.snapshot_id, c.row_id, c.column_id, p.portfolio_id, p.previous_snapshot_id,
           max(c.raw_value) FILTER (c.snapshot_id = p.previous_snapshot_id) AS old_value,
           max(c.raw_value) FILTER (c.snapshot_id = p.snapshot_id) AS new_value
    FROM (SELECT *, unnest([snapshot_id, previous_snapshot_id]) AS side FROM pairs) p
    JOIN snapshot_cells c ON c.snapshot_id = p.side
    GROUP BY ALL
)
SELECT c.* EXCLUDE (old_value, new_value), coalesce(n.title, o.title) AS title,
       old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared'
            ELSE 'edited' END AS change_kind
FROM compared c
LEFT JOIN snapshot_columns n ON n.snapshot_id = c.snapshot_id AND n.column_id = c.column_id
LEFT JOIN snapshot_columns o ON o.snapshot_id = c.previous_snapshot_id AND o.column_id = c.column_id
WHERE old_value IS DISTINCT FROM new_value
