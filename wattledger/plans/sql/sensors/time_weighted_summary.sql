SELECT tag, bucket_start, sum(v0 * (closes - opens)) / sum(closes - opens) AS avg_reading,
       min(v0) AS min_reading, max(v0) AS max_reading, sum(closes - opens) / 1e6 AS covered_seconds
FROM signal_pieces
GROUP BY ALL
