SELECT portfolio_id, row_id, column_id, internal_name, global_plant_code, subplant,
       effective_date::TIMESTAMP AS price_start_date, threshold_price
FROM dated_price_cells
WHERE subplant IS NOT NULL AND threshold_price IS NOT NULL
