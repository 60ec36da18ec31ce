SELECT * REPLACE (nullif(internal_name, '') AS internal_name,
                  nullif(global_plant_code, '') AS global_plant_code)
FROM price_schedule
