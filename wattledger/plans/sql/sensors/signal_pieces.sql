-- Each stretch between two samples of a tag, cut at the bucket edges. Times are in microseconds.
WITH standing AS (
    SELECT tag, epoch_us(ts) AS t0, if(isfinite(reading), reading, NULL) AS v0
    FROM sensor_samples
    QUALIFY row_number() OVER (PARTITION BY tag, ts ORDER BY sample_id DESC) = 1
), stretches AS (
    SELECT *, lead(t0) OVER onward AS t1, coalesce(lead(v0) OVER onward, v0) AS v1
    FROM standing
    WINDOW onward AS (PARTITION BY tag ORDER BY t0)
)
SELECT *, make_timestamptz(bucket) AS bucket_start,
       greatest(t0, bucket) AS opens, least(t1, bucket + 600000000) AS closes
FROM (SELECT *, unnest(range(floor(t0 / 600000000)::BIGINT * 600000000, t1, 600000000)) AS bucket
      FROM stretches WHERE v0 IS NOT NULL AND t1 IS NOT NULL)
