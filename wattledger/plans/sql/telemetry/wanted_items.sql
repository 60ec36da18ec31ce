-- The unrepeated items of the three wanted types, with their response's times.
SELECT * FROM summary_items
JOIN (SELECT response_id, range_start, fetched_at FROM response_bodies) USING (response_id)
WHERE NOT repeated AND summary_type IN ('Average', 'Minimum', 'Maximum')
