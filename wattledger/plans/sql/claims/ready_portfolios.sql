-- The portfolios that have all three claim sheets, and a tracker with the claim id column.
SELECT portfolio_id, sheet_id, fetched_at AS run_at
FROM current_snapshots
WHERE sheet_name = 'Claim Tracker'
  AND portfolio_id IN (SELECT portfolio_id FROM tracker_columns WHERE title = 'Record #*')
  AND portfolio_id IN (SELECT portfolio_id FROM sheet_snapshots WHERE sheet_name = 'Claim Archive')
  AND portfolio_id IN (SELECT portfolio_id FROM sheet_snapshots WHERE sheet_name = 'Task Template')
