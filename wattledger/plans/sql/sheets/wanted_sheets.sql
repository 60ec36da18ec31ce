-- The four sheets that every portfolio should have.
SELECT portfolio_id,
       unnest(['price', 'tracker', 'archive', 'template']) AS sheet_role,
       unnest(['Price Thresholds', 'Claim Tracker', 'Claim Archive', 'Task Template']) AS sheet_name
FROM (SELECT DISTINCT portfolio_id FROM sheet_snapshots)
