SELECT portfolio_id, global_plant_code, subplant, element_code, plant_name, plant_code,
       count(*) AS entry_count, max(entry_id) AS last_entry_id,
       count(*) OVER (PARTITION BY portfolio_id, global_plant_code, subplant) AS variants,
       variants > 1 AS ambiguous
FROM price_history
GROUP BY portfolio_id, global_plant_code, subplant, element_code, plant_name, plant_code
