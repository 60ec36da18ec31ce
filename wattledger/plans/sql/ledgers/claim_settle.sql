SELECT portfolio_id, claim_id, write_kind, p.sheet_row_id, if(a.ok, 'success', 'failed') AS status,
       a.ack_id IS NOT NULL AS answered, a.batch_no, a.new_row_id, a.error_msg
FROM claim_plan p
JOIN ready_portfolios USING (portfolio_id)
LEFT JOIN final_answers a USING (portfolio_id, claim_id, write_kind, run_at)
