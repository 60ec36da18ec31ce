SELECT p.*, fetch_id, t.snapshot_id AS tracker_snapshot_id, a.snapshot_id AS archive_snapshot_id
FROM claim_plan p
JOIN outage_table USING (portfolio_id, claim_id)
JOIN current_snapshots t ON t.portfolio_id = p.portfolio_id AND t.sheet_name = 'Claim Tracker'
JOIN current_snapshots a ON a.portfolio_id = p.portfolio_id AND a.sheet_name = 'Claim Archive'
