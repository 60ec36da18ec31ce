WITH wanted AS (
    SELECT portfolio_id, fetch_id, unnest((SELECT list(field_id) FROM record_fields)) AS field_id
    FROM outage_table
)
SELECT portfolio_id, field_id, field_label, count(*) AS claim_count,
       count(*) FILTER (as_written IS NULL) AS missing_count,
       count(*) FILTER (as_written = '') AS empty_count,
       count(*) FILTER (as_written <> '' AND (
           field_type IN ('currency', 'duration', 'numeric') AND number IS NULL
           OR field_type IN ('date', 'timestamp') AND instant IS NULL)) AS unfit_count,
       claim_count - missing_count - empty_count - unfit_count AS good_count
FROM wanted JOIN record_fields USING (field_id) LEFT JOIN record_values USING (fetch_id, field_id)
GROUP BY portfolio_id, field_id, field_label
