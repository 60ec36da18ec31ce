SELECT portfolio_id, run_at, claim_id, a.new_row_id AS parent_row_id,
       count(*) FILTER (s.ok) AS subtasks_added, count(*) FILTER (NOT s.ok) AS subtasks_failed,
       if(subtasks_added > 0, 'success', 'failed') AS status
FROM final_answers a
LEFT JOIN (SELECT * FROM final_answers WHERE write_kind IN ('phase', 'task')) s
    USING (portfolio_id, run_at, claim_id)
WHERE a.write_kind = 'add' AND a.ok AND a.new_row_id IS NOT NULL
GROUP BY portfolio_id, run_at, claim_id, a.new_row_id
