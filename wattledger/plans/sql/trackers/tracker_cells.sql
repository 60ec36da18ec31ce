-- The cells of the current trackers.
SELECT * FROM snapshot_cells WHERE is_current AND sheet_name = 'Claim Tracker'
