SELECT *, count(*) AS occurrences
FROM (SELECT response_id, NULL AS tag, reason FROM response_bodies
      UNION ALL SELECT response_id, tag, reason FROM response_tags
      UNION ALL SELECT response_id, tag, reason FROM response_entries
      UNION ALL
      SELECT response_id, tag,
             CASE WHEN repeated THEN 'repeated' WHEN figure IS NULL THEN 'no_figure' END
      FROM summary_items)
WHERE reason IS NOT NULL
GROUP BY ALL
