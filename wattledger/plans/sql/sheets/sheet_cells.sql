SELECT snapshot_id, row_id, column_id, portfolio_id, sheet_name, row_pos,
       coalesce(title, 'Column_' || column_id) AS title,
       raw_value, shown_text, formula, hyperlink.url AS link_url
FROM snapshot_cells
