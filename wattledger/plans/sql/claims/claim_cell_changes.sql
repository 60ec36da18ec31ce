SELECT p.portfolio_id, p.claim_id, p.column_id, p.sheet_row_id, p.title, c.raw_value AS old_value,
       p.text_value, p.number_value,
       if(coalesce(c.raw_value, '') = '', 'fill', 'overwrite') AS change_kind
FROM claim_payloads p
LEFT JOIN tracker_cells c
    ON c.portfolio_id = p.portfolio_id AND c.row_id = p.sheet_row_id AND c.column_id = p.column_id
WHERE p.write_kind = 'update'
  AND NOT coalesce(p.text_value = c.raw_value, abs(p.number_value - c.number) <= 0.000001, false)
