SELECT portfolio_id, entry_id AS old_entry_id, element_code, plant_name, global_plant_code,
       plant_code, subplant, price_start_date, threshold_price, false AS is_new
FROM price_history
UNION ALL BY NAME
SELECT * EXCLUDE (row_id, column_id), true AS is_new FROM price_delta
