WITH grid AS (
    SELECT tag, epoch_us(TIMESTAMP '2024-07-01') + 600000000 * unnest(range(13248)) AS bucket
    FROM tag_web_ids WHERE web_id IS NOT NULL
), missing AS (
    SELECT *, bucket - 600000000 * row_number() OVER (PARTITION BY tag ORDER BY bucket) AS streak
    FROM grid
    ANTI JOIN (SELECT tag, epoch_us(bucket_start) AS bucket FROM telemetry_monthly_landed
               WHERE avg_reading IS NOT NULL) USING (tag, bucket)
)
SELECT tag, make_timestamptz(min(bucket)) AS gap_start,
       make_timestamptz(max(bucket) + 600000000) AS gap_end, count(*) AS missing_buckets
FROM missing GROUP BY tag, streak
