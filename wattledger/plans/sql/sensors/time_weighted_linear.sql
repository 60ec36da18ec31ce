SELECT tag, bucket_start, sum((a + b) / 2 * (closes - opens)) / sum(closes - opens) AS avg_reading,
       min(least(a, b)) AS min_reading, max(greatest(a, b)) AS max_reading,
       sum(closes - opens) / 1e6 AS covered_seconds
FROM (SELECT *, v0 + (v1 - v0) * (opens - t0) / (t1 - t0) AS a,
                v0 + (v1 - v0) * (closes - t0) / (t1 - t0) AS b
      FROM signal_pieces)
GROUP BY ALL
