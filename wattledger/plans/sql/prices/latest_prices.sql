SELECT portfolio_id, global_plant_code, subplant, entry_id, price_start_date,
       if(isnan(threshold_price), NULL, threshold_price) AS latest_price,
       count(*) OVER unit AS entry_count
FROM price_history
WHERE global_plant_code IS NOT NULL AND subplant IS NOT NULL
WINDOW unit AS (PARTITION BY portfolio_id, global_plant_code, subplant)
QUALIFY row_number() OVER (unit ORDER BY price_start_date DESC NULLS FIRST, entry_id DESC) = 1
