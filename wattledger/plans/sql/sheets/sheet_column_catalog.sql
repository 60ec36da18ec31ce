SELECT snapshot_id, column_id, portfolio_id, column_pos, title,
       coalesce(column_type, 'TEXT_NUMBER') AS column_type,
       coalesce(column_index, 0) AS column_index,
       coalesce(formula, '') <> '' AS has_formula,
       CASE WHEN sheet_name <> 'Claim Tracker' THEN NULL
            WHEN title = 'Claim / Task Name' THEN 'add'
            WHEN title IN (SELECT target_title FROM first_mapping_entries) THEN 'both'
       END AS written_by
FROM snapshot_columns
