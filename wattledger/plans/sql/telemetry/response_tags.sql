-- Each tag of the usable responses, with the reason if it is rejected as a whole.
SELECT response_id, tag, json_extract(answer, '$.Content.Items[*]') AS items,
       CASE WHEN json_extract_string(answer, '$.Status') IS DISTINCT FROM '200' THEN 'tag_error'
            WHEN len(items) = 0 THEN 'no_items' END AS reason
FROM (SELECT response_id,
             unnest(json_keys(body)) AS tag, unnest(json_extract(body, '$.*')) AS answer
      FROM response_bodies WHERE reason IS NULL)
