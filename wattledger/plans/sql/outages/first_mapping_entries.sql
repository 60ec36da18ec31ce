-- The first mapping entry of each source field.
SELECT * FROM field_mapping QUALIFY entry_no = min(entry_no) OVER (PARTITION BY source_field)
