-- Each entry of the usable tags, with the reason if it cannot be read.
WITH members AS (
    SELECT response_id, tag, item_no, json_extract_string(item, '$.Type') AS summary_type,
           json_extract_string(item, '$.Value.Timestamp') AS time_text,
           json_extract_string(item, '$.Value.Value') AS figure_text,
           json_exists(item, '$.Value.Value') AS has_figure
    FROM (SELECT response_id, tag,
                 generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
          FROM response_tags WHERE reason IS NULL)
)
SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(time_text AS TIMESTAMPTZ)
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d(T[\d:.]+)?')
                THEN timezone('UTC', try_cast(time_text AS TIMESTAMP)) END AS bucket_start,
       CASE WHEN summary_type IS NULL OR time_text IS NULL OR NOT has_figure THEN 'incomplete'
            WHEN bucket_start IS NULL THEN 'bad_time' END AS reason
FROM members
