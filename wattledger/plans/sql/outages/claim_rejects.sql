SELECT DISTINCT r.portfolio_id, fetch_id, t.claim_id,
       if(json_type(try_cast(record_json AS JSON)) = 'OBJECT', 'no_id', 'bad_json') AS reason,
       record_json
FROM outage_records r JOIN typed_records t USING (fetch_id)
WHERE t.claim_id IS NULL
UNION ALL
SELECT portfolio_id, NULL, claim_id, 'not_found', NULL
FROM open_claims ANTI JOIN outage_table USING (portfolio_id, claim_id)
