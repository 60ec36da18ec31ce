WITH claims AS (
    SELECT p.portfolio_id, p.claim_id, 0 AS template_idx, p.write_kind,
           if(o.manual_mentions > 0, 'manual', 'query') AS origin, k.last_row_id AS sheet_row_id,
           NULL::INT AS parent_idx
    FROM claim_plan p
    JOIN open_claims o USING (portfolio_id, claim_id)
    LEFT JOIN tracked_keys k USING (portfolio_id, claim_id)
), unfit AS (
    SELECT portfolio_id FROM snapshot_columns ANTI JOIN tracker_columns USING (portfolio_id, title)
    WHERE is_current AND sheet_name = 'Task Template'
)
SELECT * FROM claims
UNION ALL
SELECT portfolio_id, claim_id, t.template_idx, if(t.template_idx IN (1, 3, 14), 'phase', 'task'),
       origin, NULL,
       CASE WHEN t.template_idx IN (1, 3, 14) THEN 0 WHEN t.template_idx = 2 THEN 1
            WHEN t.template_idx < 14 THEN 3 ELSE 14 END
FROM claims JOIN template_outline t USING (portfolio_id) ANTI JOIN unfit USING (portfolio_id)
WHERE write_kind = 'add' AND t.template_idx <= 22
