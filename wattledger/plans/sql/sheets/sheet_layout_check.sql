WITH required(sheet_role, title) AS (
    VALUES ('price', 'Internal Name'), ('price', 'Plant Code'), ('price', 'Subplant'),
           ('archive', 'Record #*'), ('template', 'Claim / Task Name'),
           ('tracker', 'Record #*'), ('tracker', 'Claim / Task Name')
    UNION SELECT 'tracker', target_title FROM field_mapping
)
SELECT portfolio_id, sheet_role, 'missing_sheet' AS problem, sheet_name AS detail,
       1::BIGINT AS occurrences
FROM wanted_sheets ANTI JOIN current_snapshots USING (portfolio_id, sheet_name)
UNION ALL
SELECT portfolio_id, sheet_role, 'missing_column', title, 1
FROM sheet_catalog JOIN required USING (sheet_role)
ANTI JOIN snapshot_columns USING (snapshot_id, title)
WHERE snapshot_id IS NOT NULL
UNION ALL
SELECT s.portfolio_id, sheet_role, 'unknown_column', column_id::VARCHAR, count(*)
FROM sheet_catalog s JOIN snapshot_cells USING (snapshot_id)
WHERE title IS NULL
GROUP BY ALL
UNION ALL
SELECT s.portfolio_id, sheet_role, 'missing_parent', r.parent_id::VARCHAR, count(*)
FROM sheet_catalog s JOIN snapshot_rows r USING (snapshot_id)
ANTI JOIN snapshot_rows p ON p.snapshot_id = r.snapshot_id AND p.row_id = r.parent_id
WHERE r.parent_id IS NOT NULL
GROUP BY ALL
