WITH kept AS (
    SELECT field_id, field_label FROM record_fields
    WHERE field_label IN (SELECT source_field FROM field_mapping)
), completed AS (
    SELECT * FROM kept
    UNION ALL
    SELECT '35', 'Longitude'
    WHERE NOT EXISTS (SELECT * FROM kept WHERE field_id = '35' OR field_label = 'Longitude')
)
SELECT field_id, field_label,
       if(field_label LIKE '%Longitude%', 'coordinate', 'standard') AS field_kind,
       arg_min(target_title, entry_no) AS target_title, count(entry_no) AS mapping_count
FROM completed LEFT JOIN field_mapping ON source_field = field_label
GROUP BY ALL
