SELECT tag, bucket_start,
       max(figure) FILTER (summary_type = 'Average') AS avg_reading,
       max(figure) FILTER (summary_type = 'Minimum') AS min_reading,
       max(figure) FILTER (summary_type = 'Maximum') AS max_reading
FROM (SELECT * FROM wanted_items
      QUALIFY row_number() OVER (PARTITION BY tag, bucket_start, summary_type
                                 ORDER BY fetched_at DESC, response_id) = 1)
GROUP BY ALL
