WITH judged AS (
    SELECT fetch_id, max(text) FILTER (field_label = 'Technology') AS technology,
           max(number) FILTER (field_label = 'Estimated Cost') AS cost,
           max(text) FILTER (field_label = 'Insurable') = 'yes'
           AND max(instant) FILTER (field_label = 'Reported Date') >= '2024-11-01 00:00:00+00'
           AND (max(number) FILTER (field_label = 'Total Downtime') / 3600000 > 720
                OR technology = 'Wind' AND cost > 216000
                OR technology IN ('Solar', 'BESS') AND cost > 160000) AS is_met
    FROM record_values JOIN record_fields USING (field_id)
    GROUP BY fetch_id
)
SELECT fetch_id, field_id, portfolio_id, claim_id, field_label,
       CASE WHEN field_type NOT IN ('currency', 'duration', 'numeric', 'date', 'timestamp')
            THEN text END AS text_value,
       CASE WHEN field_type IN ('currency', 'duration', 'numeric') THEN number END AS number_value,
       CASE WHEN field_type IN ('date', 'timestamp') THEN instant END AS time_value,
       coalesce(is_met, false) AS eligible
FROM (SELECT DISTINCT fetch_id, unnest(json_keys(try_cast(record_json AS JSON))) AS field_id
      FROM outage_records)
JOIN record_fields USING (field_id)
JOIN typed_records USING (fetch_id)
LEFT JOIN judged USING (fetch_id)
LEFT JOIN record_values USING (fetch_id, field_id)
WHERE claim_id IS NOT NULL
