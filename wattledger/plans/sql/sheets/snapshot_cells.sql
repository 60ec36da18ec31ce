-- The cells of every snapshot, with their column's title and their value as a number, if any.
SELECT c.*, k.title, k.column_pos,
       coalesce(c.display_value, c.raw_value) AS shown_text,
       CASE WHEN regexp_full_match(c.raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(c.raw_value AS DOUBLE))
            THEN try_cast(c.raw_value AS DOUBLE) END AS number
FROM (SELECT * EXCLUDE (cells), unnest(cells, max_depth := 2) FROM snapshot_rows) c
LEFT JOIN snapshot_columns k USING (snapshot_id, column_id)
