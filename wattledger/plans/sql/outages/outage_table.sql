SELECT * EXCLUDE (fetched_at, by_downtime, by_cost, eligible)
FROM typed_records
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY portfolio_id, claim_id ORDER BY fetched_at DESC, fetch_id) = 1
