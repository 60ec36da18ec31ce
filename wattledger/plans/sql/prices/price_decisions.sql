WITH stored AS (
    SELECT * FROM price_history
    QUALIFY entry_id = max(entry_id) OVER (
        PARTITION BY portfolio_id, global_plant_code, subplant, price_start_date)
)
SELECT s.* EXCLUDE (internal_name),
       if(isnan(h.threshold_price), NULL, h.threshold_price) AS stored_price, l.latest_price,
       CASE WHEN h.entry_id IS NOT NULL THEN
                if(abs(stored_price - s.threshold_price) <= 0.001, 'stored', 'ignored_correction')
            WHEN l.latest_price IS NULL THEN 'first_price'
            WHEN abs(l.latest_price - s.threshold_price) > 0.001 THEN 'changed'
            ELSE 'unchanged' END AS decision
FROM price_schedule s
LEFT JOIN latest_prices l USING (portfolio_id, global_plant_code, subplant)
LEFT JOIN stored h
    ON h.portfolio_id = s.portfolio_id AND h.subplant = s.subplant
   AND h.global_plant_code IS NOT DISTINCT FROM s.global_plant_code
   AND h.price_start_date = s.price_start_date
