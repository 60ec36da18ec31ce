-- The summaries of the tags that have a dot, split there into turbine and signal.
SELECT *, regexp_extract(tag, '(?s)^(.*)\.', 1) AS turbine, regexp_extract(tag, '[^.]*$') AS signal
FROM time_weighted_summary
WHERE contains(tag, '.')
