SELECT o.portfolio_id, o.claim_id, p.subplant, o.global_plant_code, o.started_at, p.valid_from,
       p.threshold_price
FROM outage_table o
LEFT JOIN price_periods p
    ON p.portfolio_id = o.portfolio_id AND p.global_plant_code = o.global_plant_code
   AND p.valid_from <= timezone('UTC', o.started_at)
   AND coalesce(p.valid_to, 'infinity') > timezone('UTC', o.started_at)
