-- Every non-null value of every readable record, read as text, as a number and as an instant.
WITH members AS (
    SELECT fetch_id, field_id, json_extract(body, '/' || field_id) AS member
    FROM (SELECT *, unnest(json_keys(body)) AS field_id
          FROM (SELECT DISTINCT fetch_id, try_cast(record_json AS JSON) AS body
                FROM outage_records))
), unwrapped AS (
    SELECT fetch_id, field_id,
           if(json_type(member) = 'OBJECT', json_extract(member, '/value'), member) AS value
    FROM members
), written AS (
    SELECT *, json_extract_string(value, '$') AS as_written FROM unwrapped
    WHERE json_type(value) <> 'NULL'
)
SELECT fetch_id, field_id, as_written,
       if(json_type(value) = 'OBJECT', coalesce(json_extract_string(value, '/#text'), ''),
          as_written) AS text,
       CASE WHEN regexp_full_match(as_written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(as_written AS DOUBLE))
            THEN try_cast(as_written AS DOUBLE) END AS number,
       CASE WHEN number >= -62135596800000 AND number < 253402300800000
            THEN make_timestamptz(floor(number)::BIGINT * 1000) END AS instant
FROM written
