SELECT place // 100 AS chunk_no, count(*) AS tag_count,
       count(*) - count(web_id) AS unresolved_count,
       list(tag ORDER BY place) AS tags
FROM (SELECT *, row_number() OVER (ORDER BY first_line_id) - 1 AS place FROM tag_web_ids)
GROUP BY ALL
