SELECT d.portfolio_id, d.row_id, d.column_id, n.element_code, n.plant_name, d.global_plant_code,
       n.plant_code, d.subplant, d.price_start_date, d.threshold_price
FROM price_decisions d
LEFT JOIN plant_references n
    ON n.portfolio_id = d.portfolio_id AND n.subplant = d.subplant
   AND n.global_plant_code IS NOT DISTINCT FROM d.global_plant_code
WHERE d.decision IN ('first_price', 'changed')
