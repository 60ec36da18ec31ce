WITH wanted AS (
    SELECT portfolio_id, claim_id, origin, fetch_id,
           unnest((SELECT list(source_field) FROM first_mapping_entries)) AS field_label
    FROM open_claims JOIN outage_table USING (portfolio_id, claim_id)
)
SELECT portfolio_id, claim_id, field_label AS source_field, origin,
       CASE WHEN field_label LIKE '%Date' THEN coalesce(
                strftime(timezone('UTC', instant), '%Y-%m-%dT%H:%M:%SZ'),
                as_written, '2000-01-01T00:00:00Z')
            WHEN as_written IS NULL
                THEN if(field_label = 'Unit Number', 'Multiple Units', 'NO_DATA')
            WHEN field_label IN ('Latitude', 'Longitude', 'Total Downtime') THEN NULL
            WHEN field_label = 'Estimated Cost' THEN '$' || format('{:,.2f}', coalesce(number, 0))
            ELSE text END AS text_value,
       CASE WHEN as_written IS NULL THEN NULL
            WHEN field_label IN ('Latitude', 'Longitude') THEN coalesce(number, 0)
            WHEN field_label = 'Total Downtime' THEN coalesce(number / 3600000, 0)
       END AS number_value
FROM wanted
LEFT JOIN record_field_schema USING (field_label)
LEFT JOIN record_values USING (fetch_id, field_id)
