SELECT portfolio_id,
       CASE sheet_name WHEN 'Claim Tracker' THEN 'tracker' ELSE 'archive' END AS sheet_role,
       shown_text AS claim_id,
       first(row_id ORDER BY row_pos) AS first_row_id,
       last(row_id ORDER BY row_pos) AS last_row_id,
       count(*) AS row_count
FROM snapshot_cells
WHERE is_current AND sheet_name IN ('Claim Tracker', 'Claim Archive')
  AND title = 'Record #*' AND shown_text <> ''
GROUP BY ALL
