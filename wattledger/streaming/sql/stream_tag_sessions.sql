WITH marked AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY tag ORDER BY ts)) AS pause
    FROM (SELECT DISTINCT tag, ts FROM sensor_samples)
)
SELECT tag, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS instant_count
FROM (SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY tag ORDER BY ts) AS breaks
      FROM marked)
GROUP BY tag, breaks
