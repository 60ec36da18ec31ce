WITH versions AS (
    SELECT * FROM typed_records WHERE claim_id IS NOT NULL
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY portfolio_id, claim_id, fetched_at)
)
SELECT portfolio_id, claim_id, (row_number() OVER claim)::INT AS version_no, fetch_id, fetched_at,
       lead(fetched_at) OVER claim AS superseded_at, repair_cost,
       lag(repair_cost) OVER claim AS previous_cost, downtime_hours, eligible,
       CASE WHEN eligible <> lag(eligible, 1, false) OVER claim
            THEN if(eligible, 'entered', 'left') END AS transition
FROM versions
WINDOW claim AS (PARTITION BY portfolio_id, claim_id ORDER BY fetched_at)
