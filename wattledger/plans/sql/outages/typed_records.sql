-- Every landed record once, with its typed columns and its eligibility.
WITH typed AS (
    SELECT portfolio_id, nullif(max(as_written) FILTER (field_id = '3'), '') AS claim_id, fetch_id,
           max(text) FILTER (field_id = '7') AS plant_name,
           max(text) FILTER (field_id = '8') AS global_plant_code,
           max(text) FILTER (field_id = '16') AS technology,
           max(text) FILTER (field_id = '18') AS unit_number,
           max(text) FILTER (field_id = '30') AS root_cause,
           max(text) FILTER (field_id = '41') AS insurable,
           max(instant) FILTER (field_id = '21') AS started_at,
           max(instant) FILTER (field_id = '22') AS ended_at,
           max(instant) FILTER (field_id = '42') AS reported_at,
           max(number) FILTER (field_id = '27') AS repair_cost,
           max(number) FILTER (field_id = '28') / 3600000 AS downtime_hours,
           max(number) FILTER (field_id = '34') AS latitude,
           max(number) FILTER (field_id = '35') AS longitude,
           fetched_at
    FROM outage_records LEFT JOIN record_values USING (fetch_id)
    GROUP BY portfolio_id, fetch_id, fetched_at
)
SELECT *, coalesce(downtime_hours > 720, false) AS by_downtime,
       coalesce(technology = 'Wind' AND repair_cost > 216000
             OR technology IN ('Solar', 'BESS') AND repair_cost > 160000, false) AS by_cost,
       coalesce(insurable = 'yes' AND reported_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00'
            AND (by_downtime OR by_cost), false) AS eligible
FROM typed
