SELECT tag, grain,
       timezone('UTC', date_trunc(grain, timezone('UTC', bucket_start))) AS period_start,
       count(*) AS bucket_count, sum(covered_seconds) AS covered_seconds,
       sum(avg_reading * covered_seconds) / sum(covered_seconds) AS avg_reading,
       min(min_reading) AS min_reading, max(max_reading) AS max_reading
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM time_weighted_summary)
GROUP BY ALL
