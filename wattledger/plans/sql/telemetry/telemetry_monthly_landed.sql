WITH winners AS (
    SELECT *, year(timezone('UTC', range_start))::INT AS data_year,
           month(timezone('UTC', range_start))::INT AS data_month
    FROM wanted_items JOIN tag_web_ids USING (tag)
    WHERE web_id IS NOT NULL AND data_year = 2024 AND data_month IN (7, 8, 9)
    QUALIFY row_number() OVER (PARTITION BY tag, bucket_start, summary_type, data_month
                               ORDER BY fetched_at DESC, response_id) = 1
)
SELECT tag, bucket_start,
       max(figure) FILTER (summary_type = 'Average') AS avg_reading,
       max(figure) FILTER (summary_type = 'Minimum') AS min_reading,
       max(figure) FILTER (summary_type = 'Maximum') AS max_reading,
       data_year, data_month
FROM winners GROUP BY ALL
