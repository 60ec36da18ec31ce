SELECT portfolio_id, r.row_id, claim_id,
       CASE WHEN r.row_id <> k.first_row_id THEN 'duplicate'
            WHEN a.row_count IS NOT NULL THEN 'archived'
            WHEN o.fetch_id IS NULL THEN 'no_record' ELSE 'not_open' END AS reason
FROM tracker_rows r
SEMI JOIN ready_portfolios USING (portfolio_id)
JOIN tracked_keys k USING (portfolio_id, claim_id)
LEFT JOIN archived_keys a USING (portfolio_id, claim_id)
LEFT JOIN outage_table o USING (portfolio_id, claim_id)
LEFT JOIN claim_plan p USING (portfolio_id, claim_id)
WHERE p.sheet_row_id IS DISTINCT FROM r.row_id
