SELECT ['month', 'technology', NULL, 'fleet'][grouping(technology, report_month) + 1] AS grain,
       technology, report_month, count(*) AS claim_count,
       count(*) FILTER (write_kind = 'add') AS new_claims,
       count(DISTINCT portfolio_id) AS portfolio_count,
       coalesce(sum(repair_cost), 0) AS total_cost, coalesce(sum(downtime_hours), 0) AS total_hours,
       count(*) - count(repair_cost) AS uncosted_claims
FROM (SELECT *, date_trunc('month', timezone('UTC', reported_at))::DATE AS report_month
      FROM claim_plan JOIN outage_table USING (portfolio_id, claim_id))
GROUP BY ROLLUP (technology, report_month)
