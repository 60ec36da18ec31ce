WITH standing AS (
    SELECT * FROM price_history
    WHERE global_plant_code IS NOT NULL AND subplant IS NOT NULL AND price_start_date IS NOT NULL
      AND NOT isnan(threshold_price)
    QUALIFY entry_id = max(entry_id) OVER (
        PARTITION BY portfolio_id, global_plant_code, subplant, price_start_date)
)
SELECT portfolio_id, global_plant_code, subplant, price_start_date AS valid_from,
       lead(price_start_date) OVER unit AS valid_to, entry_id, threshold_price,
       lag(threshold_price) OVER unit AS previous_price
FROM standing
WINDOW unit AS (PARTITION BY portfolio_id, global_plant_code, subplant ORDER BY price_start_date)
