WITH stops AS (
    SELECT turbine, min(bucket_start) AS stop_start, max(bucket_start) + INTERVAL 10 MINUTE AS stop_end
    FROM (SELECT *, row_number() OVER (PARTITION BY turbine ORDER BY bucket_start) AS place
          FROM turbine_wide WHERE rotor_speed < 1 AND wind_speed >= 3)
    GROUP BY turbine, epoch(bucket_start) - 600 * place
), shared AS (
    SELECT turbine, stop_start, epoch_us(greatest(started_at, stop_start)) AS opens,
           epoch_us(least(ended_at, stop_end)) AS closes
    FROM stops JOIN outage_table ON turbine = global_plant_code || '.' || unit_number
    WHERE started_at IS NOT NULL AND opens < closes
), covered AS (
    SELECT turbine, stop_start, greatest(0, closes - greatest(opens, max(closes) OVER (
        PARTITION BY turbine, stop_start ORDER BY opens
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS micros
    FROM shared
)
SELECT turbine, stop_start, stop_end, count(micros) AS outage_count,
       (epoch_us(stop_end) - epoch_us(stop_start) - coalesce(sum(micros), 0)) / 1e6
           AS unreported_seconds
FROM stops LEFT JOIN covered USING (turbine, stop_start)
GROUP BY turbine, stop_start, stop_end
