SELECT portfolio_id, claim_id, technology, reported_at, downtime_hours, repair_cost, by_downtime,
       by_cost
FROM typed_records SEMI JOIN outage_table USING (fetch_id)
WHERE eligible
