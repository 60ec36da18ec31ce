SELECT tag, count(*) AS landed_rows, count(l.avg_reading - s.avg_reading) AS compared_rows,
       count(*) - count(l.avg_reading + l.min_reading + l.max_reading) AS incomplete_rows,
       count(*) FILTER (l.min_reading + l.max_reading IS NOT NULL
           AND (l.avg_reading < l.min_reading OR l.avg_reading > l.max_reading)) AS disordered_rows,
       avg(abs(l.avg_reading - s.avg_reading)) AS mean_abs_diff,
       max(abs(l.avg_reading - s.avg_reading)) AS max_abs_diff
FROM telemetry_monthly_landed l LEFT JOIN time_weighted_summary s USING (tag, bucket_start)
GROUP BY tag
