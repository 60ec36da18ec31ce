SELECT portfolio_id, claim_id, tag, count(*) AS bucket_count,
       sum(avg_reading * covered_seconds) / sum(covered_seconds) AS avg_reading,
       min(min_reading) AS min_reading, max(max_reading) AS max_reading
FROM outage_table JOIN turbine_buckets ON turbine = global_plant_code || '.' || unit_number
WHERE bucket_start >= started_at
  AND (ended_at IS NULL OR epoch_us(bucket_start) + 600000000 <= epoch_us(ended_at))
GROUP BY ALL
