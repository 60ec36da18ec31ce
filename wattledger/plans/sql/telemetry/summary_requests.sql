WITH chunks AS (
    SELECT place // 9 AS chunk_no, list(tag ORDER BY place) AS tags,
           list(web_id ORDER BY place) AS web_ids
    FROM (SELECT *, row_number() OVER (ORDER BY first_line_id) - 1 AS place
          FROM tag_web_ids WHERE web_id IS NOT NULL)
    GROUP BY ALL
)
SELECT request_day, chunk_no, strftime(request_day, '%Y_%m') AS month_label,
       request_day || 'T00:00:00' AS start_text, (request_day + 1) || 'T00:00:00' AS end_text,
       tags, web_ids
FROM (SELECT *, DATE '2024-07-01' + unnest(range(92))::INT AS request_day FROM chunks)
