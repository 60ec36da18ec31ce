SELECT portfolio_id, c.row_pos AS template_idx, k.column_id, title,
       coalesce(c.raw_value, '') AS text_value, nullif(c.formula, '') AS formula,
       c.hyperlink.url AS link_url
FROM snapshot_cells c JOIN tracker_columns k USING (portfolio_id, title)
WHERE c.is_current AND c.sheet_name = 'Task Template'
  AND (c.raw_value IS NOT NULL OR c.formula <> '' OR c.hyperlink.url IS NOT NULL)
