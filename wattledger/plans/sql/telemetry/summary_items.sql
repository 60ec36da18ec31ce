SELECT response_id, tag, item_no, bucket_start, summary_type,
       CASE WHEN regexp_full_match(figure_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(figure_text AS DOUBLE))
            THEN try_cast(figure_text AS DOUBLE) END AS figure,
       count(*) OVER (PARTITION BY response_id, tag, bucket_start, summary_type) > 1 AS repeated
FROM response_entries WHERE reason IS NULL
