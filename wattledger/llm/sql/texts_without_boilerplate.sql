WITH numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS core FROM numbered
), boilerplate AS (
    SELECT core FROM (SELECT DISTINCT core, source FROM trimmed WHERE core != '')
    GROUP BY core HAVING count(*) >= 10
), remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS cleaned
    FROM trimmed ANTI JOIN boilerplate USING (core)
    GROUP BY doc_id
)
SELECT doc_id, if(d.text IS NULL, NULL, coalesce(cleaned, '')) AS text,
       coalesce(length(d.text) - length(coalesce(cleaned, '')), 0) AS removed_chars
FROM documents d LEFT JOIN remaining USING (doc_id)
