WITH answers AS (
    SELECT lookup_id, fetched_at, unnest(json_keys(body)) AS tag,
           json_extract_string(unnest(json_extract(body, '$.*')), '$.Content.Items[0].WebId')
               AS web_id
    FROM (SELECT *, try_cast(response_json AS JSON) AS body FROM tag_lookups)
    WHERE http_status IN (200, 207)
)
SELECT tag, min(line_id) AS first_line_id,
       first(web_id ORDER BY fetched_at DESC, lookup_id) AS web_id,
       first(lookup_id ORDER BY fetched_at DESC, lookup_id) AS lookup_id
FROM turbine_tags LEFT JOIN (SELECT * FROM answers WHERE web_id IS NOT NULL) USING (tag)
WHERE tag <> ''
GROUP BY tag
