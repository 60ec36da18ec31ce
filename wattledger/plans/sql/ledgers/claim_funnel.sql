WITH fates AS (
    SELECT portfolio_id, origin,
           CASE WHEN o.fetch_id IS NULL THEN 'not_found' WHEN r.run_at IS NULL THEN 'not_ready'
                WHEN a.row_count IS NOT NULL THEN 'archived' WHEN s.status = 'failed' THEN 'failed'
                WHEN s.write_kind = 'update' THEN 'updated' ELSE 'added' END AS fate,
           count(*) OVER (PARTITION BY portfolio_id) AS open_count
    FROM open_claims
    LEFT JOIN outage_table o USING (portfolio_id, claim_id)
    LEFT JOIN ready_portfolios r USING (portfolio_id)
    LEFT JOIN archived_keys a USING (portfolio_id, claim_id)
    LEFT JOIN claim_settle s USING (portfolio_id, claim_id)
)
SELECT portfolio_id, origin, fate, count(*) AS claim_count,
       count(*) / max(open_count) AS portfolio_share
FROM fates GROUP BY ALL
