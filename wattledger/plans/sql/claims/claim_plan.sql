SELECT portfolio_id, claim_id, origin, if(first_row_id IS NULL, 'add', 'update') AS write_kind,
       first_row_id AS sheet_row_id
FROM open_claims
SEMI JOIN outage_table USING (portfolio_id, claim_id)
SEMI JOIN ready_portfolios USING (portfolio_id)
ANTI JOIN archived_keys USING (portfolio_id, claim_id)
LEFT JOIN tracked_keys USING (portfolio_id, claim_id)
