-- The filled cells of the dated columns, with the id cells of their rows.
WITH cells AS (
    SELECT * FROM snapshot_cells WHERE is_current AND sheet_name = 'Price Thresholds'
), ids AS (
    SELECT portfolio_id, row_id,
           max(raw_value) FILTER (title = 'Internal Name') AS internal_name,
           max(raw_value) FILTER (title = 'Plant Code') AS global_plant_code,
           max(raw_value) FILTER (title = 'Subplant') AS subplant_text,
           max(CASE WHEN regexp_full_match(raw_value, '-?\d+') THEN try_cast(raw_value AS BIGINT)
                    ELSE try_cast(trunc(number) AS BIGINT) END)
               FILTER (title = 'Subplant') AS subplant
    FROM cells GROUP BY ALL
)
SELECT ids.*, column_id, effective_date, raw_value AS price_text, number AS threshold_price
FROM cells
JOIN price_header_dates USING (portfolio_id, column_id)
JOIN ids USING (portfolio_id, row_id)
WHERE effective_date IS NOT NULL AND raw_value IS NOT NULL
