WITH listed AS (
    SELECT portfolio_id, page_id,
           unnest(if(json_exists(body, '$.record'),
                     json_extract_string(body, '$.record[*].f."#text"'),
                     json_extract_string(body, '$.data[*]."3".value'))) AS claim_id
    FROM (SELECT DISTINCT *, try_cast(response_json AS JSON) AS body FROM record_id_pages)
)
SELECT portfolio_id, claim_id, count(page_id) AS times_listed, min(page_id) AS first_page_id,
       CASE WHEN max(fetch_id) IS NULL THEN 'not_fetched'
            WHEN times_listed = 0 THEN 'not_listed' ELSE 'ok' END AS finding
FROM listed FULL JOIN outage_table USING (portfolio_id, claim_id)
WHERE claim_id <> ''
GROUP BY portfolio_id, claim_id
