SELECT portfolio_id, run_at,
       count(*) FILTER (write_kind = 'update') AS updates,
       count(*) FILTER (write_kind = 'update' AND ok) AS successful_updates,
       count(*) FILTER (write_kind = 'add') AS adds,
       count(*) FILTER (write_kind = 'add' AND ok) AS successful_adds,
       count(*) FILTER (write_kind IN ('phase', 'task') AND ok) AS subtasks_added,
       coalesce(round_even(
           10000 * (successful_updates + successful_adds) / nullif(updates + adds, 0), 0) / 100, 0)
           AS success_rate
FROM final_answers
GROUP BY portfolio_id, run_at
