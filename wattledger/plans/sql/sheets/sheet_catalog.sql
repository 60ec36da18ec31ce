SELECT w.portfolio_id, w.sheet_role, c.sheet_id, c.snapshot_id, c.fetched_at,
       'sheets/' || c.sheet_id AS sheet_path,
       (SELECT count(DISTINCT s.sheet_id) FROM sheet_snapshots s
        WHERE s.portfolio_id = w.portfolio_id AND s.sheet_name = w.sheet_name) AS candidates
FROM wanted_sheets w
LEFT JOIN current_snapshots c USING (portfolio_id, sheet_name)
