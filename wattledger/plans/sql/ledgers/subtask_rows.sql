SELECT portfolio_id, claim_id, template_idx, new_row_id AS claim_row_id, outline_level, phase_idx,
       task_name, count(column_id)::INT AS cell_count
FROM claim_settle
JOIN template_outline USING (portfolio_id)
LEFT JOIN template_cells USING (portfolio_id, template_idx)
WHERE write_kind = 'add' AND status = 'success' AND new_row_id IS NOT NULL
  AND outline_level IS NOT NULL
GROUP BY ALL
