-- The last answer to each write.
SELECT *, coalesce(outcome = 'success', false) AS ok FROM write_acks
QUALIFY row_number() OVER (
    PARTITION BY portfolio_id, run_at, write_kind, claim_id,
                 if(write_kind IN ('phase', 'task'), template_idx, NULL)
    ORDER BY processed_at DESC, ack_id DESC) = 1
