WITH writes AS (
    SELECT portfolio_id, run_at, write_kind,
           last(outcome ORDER BY processed_at, ack_id) AS outcome,
           count(DISTINCT ack_id) AS answers, max(processed_at) AS processed_at
    FROM write_acks
    GROUP BY portfolio_id, run_at, write_kind, claim_id, template_idx
)
SELECT portfolio_id, run_at, write_kind, count(*) AS write_count,
       count(*) FILTER (outcome = 'success') AS successful_writes,
       write_count - successful_writes AS failed_writes,
       count(*) FILTER (answers > 1) AS retried_writes, max(processed_at) AS last_processed_at
FROM writes
GROUP BY portfolio_id, run_at, write_kind
