-- Each portfolio's current snapshot of every sheet name.
SELECT * FROM sheet_snapshots
QUALIFY row_number() OVER (
    PARTITION BY portfolio_id, sheet_name ORDER BY fetched_at DESC, snapshot_id) = 1
