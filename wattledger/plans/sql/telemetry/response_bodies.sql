-- Each summary response once, with the reason if it is rejected as a whole.
SELECT DISTINCT *, try_cast(response_json AS JSON) AS body,
       CASE WHEN coalesce(http_status, 0) NOT IN (200, 207) THEN 'http_error'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' END AS reason
FROM summary_responses
