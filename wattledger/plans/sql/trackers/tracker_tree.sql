WITH RECURSIVE descent AS (
    SELECT r.portfolio_id, r.row_id, r.row_id AS root_row_id, 0 AS depth, [r.row_id] AS row_path,
           r.parent_id IS NOT NULL AS is_orphan, nullif(r.claim_id, '') AS claim_id
    FROM tracker_rows r
    ANTI JOIN tracker_rows p ON p.portfolio_id = r.portfolio_id AND p.row_id = r.parent_id
    UNION ALL
    SELECT r.portfolio_id, r.row_id, d.root_row_id, d.depth + 1, list_append(d.row_path, r.row_id),
           d.is_orphan, d.claim_id
    FROM descent d JOIN tracker_rows r ON r.portfolio_id = d.portfolio_id AND r.parent_id = d.row_id
)
SELECT * FROM descent
