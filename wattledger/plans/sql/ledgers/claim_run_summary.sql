SELECT r.portfolio_id, r.run_at,
       (SELECT count(*) FROM open_claims o SEMI JOIN outage_table USING (portfolio_id, claim_id)
        WHERE o.portfolio_id = r.portfolio_id) AS source_claims,
       (SELECT count(*) FROM archived_keys a WHERE a.portfolio_id = r.portfolio_id)
           AS archived_claims,
       count(*) FILTER (write_kind = 'update') AS updates,
       count(*) FILTER (write_kind = 'add') AS adds,
       count(*) FILTER (write_kind = 'update' AND s.status = 'success') AS successful_updates,
       updates - successful_updates AS failed_updates,
       count(*) FILTER (write_kind = 'add' AND s.status = 'success') AS successful_adds,
       adds - successful_adds AS failed_adds,
       count(DISTINCT batch_no) FILTER (write_kind = 'update') AS update_batches,
       count(DISTINCT batch_no) FILTER (write_kind = 'add') AS add_batches,
       coalesce(sum(c.subtasks_added), 0)::BIGINT AS subtasks_added,
       count(*) FILTER (c.subtasks_added > 0) AS parents_with_subtasks
FROM ready_portfolios r
LEFT JOIN claim_settle s ON s.portfolio_id = r.portfolio_id
LEFT JOIN subtask_counts c
    ON c.portfolio_id = r.portfolio_id AND c.run_at = r.run_at AND c.claim_id = s.claim_id
   AND s.write_kind = 'add' AND s.status = 'success'
GROUP BY r.portfolio_id, r.run_at
