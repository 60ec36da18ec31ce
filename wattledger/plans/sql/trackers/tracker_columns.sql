-- The columns of the current trackers.
SELECT portfolio_id, title, column_id FROM snapshot_columns
WHERE is_current AND sheet_name = 'Claim Tracker'
