-- The claims on the current trackers.
SELECT * FROM sheet_claim_keys WHERE sheet_role = 'tracker'
