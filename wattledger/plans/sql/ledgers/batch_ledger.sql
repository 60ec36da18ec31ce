WITH marked AS (
    SELECT *, coalesce(outcome = 'success', false) AS ok,
           row_number() OVER (
               PARTITION BY portfolio_id, run_at, write_kind, batch_no, claim_id, template_idx
               ORDER BY processed_at DESC, ack_id DESC) = 1 AS is_last
    FROM write_acks
)
SELECT portfolio_id, run_at, write_kind, batch_no, count(*) FILTER (is_last) AS row_count,
       count(*) FILTER (is_last AND ok) AS successful_rows,
       row_count - successful_rows AS failed_rows, failed_rows = 0 AS succeeded,
       max(attempt) AS attempts, max(processed_at) AS finished_at,
       last(error_msg ORDER BY processed_at, ack_id) FILTER (is_last AND NOT ok) AS error_msg
FROM marked
GROUP BY portfolio_id, run_at, write_kind, batch_no
