SELECT tag, bucket_start, avg_reading, min_reading, max_reading,
       year(timezone('UTC', bucket_start))::INT AS data_year,
       month(timezone('UTC', bucket_start))::INT AS data_month
FROM time_weighted_summary JOIN tag_web_ids USING (tag)
WHERE web_id IS NOT NULL AND data_year = 2024 AND data_month IN (7, 8, 9)
