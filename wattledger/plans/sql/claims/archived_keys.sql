-- The claims on the current archives.
SELECT * FROM sheet_claim_keys WHERE sheet_role = 'archive'
