WITH targets AS (
    SELECT target_title AS title, arg_max(source_field, entry_no) AS source_field
    FROM field_mapping WHERE target_title <> 'Claim / Task Name' GROUP BY ALL
), textless_objects AS (
    SELECT portfolio_id, claim_id, field_label AS source_field, '' AS text_value, as_written
    FROM outage_table JOIN record_values USING (fetch_id) JOIN record_field_schema USING (field_id)
    WHERE text = '' AND as_written LIKE '{%' AND as_written NOT LIKE '%"#text":"%'
)
SELECT portfolio_id, claim_id, template_idx, column_id, title,
       coalesce(as_written, text_value) AS text_value, number_value,
       NULL::VARCHAR AS formula, NULL::VARCHAR AS link_url
FROM claim_sync_legacy
JOIN claim_details USING (portfolio_id, claim_id)
JOIN targets USING (source_field)
JOIN tracker_columns USING (portfolio_id, title)
LEFT JOIN textless_objects USING (portfolio_id, claim_id, source_field, text_value)
WHERE template_idx = 0
UNION ALL
SELECT portfolio_id, claim_id, 0, column_id, title, NULL, NULL, formula, NULL
FROM claim_payloads WHERE formula IS NOT NULL
UNION ALL
SELECT r.portfolio_id, r.claim_id, r.template_idx, k.column_id, k.title, coalesce(c.raw_value, ''),
       NULL, NULL, c.hyperlink.url
FROM claim_sync_legacy r
JOIN snapshot_cells c ON c.portfolio_id = r.portfolio_id AND c.row_pos = r.template_idx
JOIN tracker_columns k ON k.portfolio_id = r.portfolio_id AND k.title = c.title
WHERE c.is_current AND c.sheet_name = 'Task Template'
