WITH once AS (
    SELECT *, count(*) AS copies FROM sensor_samples GROUP BY ALL
), judged AS (
    SELECT *, sample_id < max(sample_id) OVER (PARTITION BY tag, ts) AS superseded,
           ts < max(ts) OVER (PARTITION BY tag ORDER BY epoch_us(received_at)
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken,
           epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY tag ORDER BY ts)) AS pause
    FROM once
)
SELECT tag, sum(copies)::BIGINT AS row_count, count(*) AS sample_count,
       count(*) FILTER (superseded) AS superseded_count,
       count(*) FILTER (reading IS NULL OR NOT isfinite(reading)) AS bad_count,
       count(*) FILTER (overtaken) AS out_of_order_count,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds,
       max(pause) FILTER (pause > 0) / 1e6 AS longest_silence_seconds
FROM judged GROUP BY tag
