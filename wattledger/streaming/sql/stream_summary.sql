-- Once all samples are worked in, the stream holds what the batch job computes.
SELECT * FROM time_weighted_summary
