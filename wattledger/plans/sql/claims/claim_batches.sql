-- The requests of the outbox job, without their JSON text.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, write_kind
                                 ORDER BY origin DESC, claim_id) - 1 AS place,
           (SELECT count(*) FROM claim_payloads c
            WHERE c.portfolio_id = p.portfolio_id AND c.claim_id = p.claim_id) AS cells
    FROM claim_plan p
)
SELECT portfolio_id, write_kind, place // 100 AS batch_no, sheet_id, count(*)::INT AS row_count,
       sum(cells)::BIGINT AS cell_count, list(claim_id ORDER BY place) AS claim_ids
FROM ranked JOIN ready_portfolios USING (portfolio_id)
GROUP BY ALL
