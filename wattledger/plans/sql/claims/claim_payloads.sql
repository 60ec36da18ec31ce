WITH targets AS (
    SELECT target_title AS title, arg_max(source_field, entry_no) AS source_field
    FROM first_mapping_entries WHERE target_title <> 'Claim / Task Name' GROUP BY ALL
)
SELECT portfolio_id, claim_id, column_id, write_kind, sheet_row_id, title, text_value, number_value,
       NULL::VARCHAR AS formula
FROM claim_plan
JOIN claim_details USING (portfolio_id, claim_id)
JOIN targets USING (source_field)
JOIN tracker_columns USING (portfolio_id, title)
UNION ALL
SELECT portfolio_id, claim_id, column_id, write_kind, sheet_row_id, title, NULL, NULL,
       '=IF([Record #*]@row <> 0, [Site*]@row + " -  " + [Accident Description]@row, "")'
FROM claim_plan JOIN tracker_columns USING (portfolio_id)
WHERE write_kind = 'add' AND title = 'Claim / Task Name'
