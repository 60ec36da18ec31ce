SELECT portfolio_id, claim_id, fetch_id, fetched_at, first_row_id AS sheet_row_id, plant_name,
       technology, started_at, repair_cost, downtime_hours
FROM typed_records
SEMI JOIN ready_portfolios USING (portfolio_id)
ANTI JOIN archived_keys USING (portfolio_id, claim_id)
LEFT JOIN tracked_keys USING (portfolio_id, claim_id)
LEFT JOIN (SELECT *, true AS listed FROM manual_claims) USING (portfolio_id, claim_id)
WHERE claim_id IS NOT NULL AND (eligible OR listed)
QUALIFY row_number() OVER (
    PARTITION BY portfolio_id, claim_id ORDER BY fetched_at DESC, fetch_id) = 1
