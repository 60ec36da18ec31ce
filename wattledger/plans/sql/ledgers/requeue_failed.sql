SELECT portfolio_id, run_at, write_kind, claim_id, template_idx,
       row_number() OVER (PARTITION BY portfolio_id, run_at
                          ORDER BY claim_id, template_idx NULLS LAST, write_kind) - 1 AS retry_no,
       batch_no AS failed_batch_no, a.error_msg
FROM final_answers a JOIN batch_ledger b USING (portfolio_id, run_at, write_kind, batch_no)
WHERE write_kind IN ('phase', 'task') AND NOT a.ok AND b.row_count > 1
