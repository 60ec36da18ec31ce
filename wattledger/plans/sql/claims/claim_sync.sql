WITH cells AS (
    SELECT c.portfolio_id, c.row_id::VARCHAR AS row_key, c.column_id,
           c.parent_id::VARCHAR AS parent_key, c.raw_value AS text_value,
           NULL::DOUBLE AS number_value, c.formula, c.hyperlink.url AS link_url
    FROM tracker_cells c
    SEMI JOIN ready_portfolios USING (portfolio_id)
    ANTI JOIN claim_payloads p
        ON p.portfolio_id = c.portfolio_id AND p.sheet_row_id = c.row_id
       AND p.column_id = c.column_id
    UNION ALL
    SELECT p.portfolio_id, coalesce(p.sheet_row_id::VARCHAR, 'new/0/' || p.claim_id), p.column_id,
           r.parent_id::VARCHAR, p.text_value, p.number_value, p.formula, NULL
    FROM claim_payloads p
    LEFT JOIN tracker_rows r ON r.portfolio_id = p.portfolio_id AND r.row_id = p.sheet_row_id
    UNION ALL
    SELECT portfolio_id, 'new/' || template_idx || '/' || claim_id, column_id,
           'new/' || coalesce(phase_idx, 0) || '/' || claim_id, text_value, NULL, formula, link_url
    FROM claim_plan
    JOIN template_outline USING (portfolio_id)
    JOIN template_cells USING (portfolio_id, template_idx)
    WHERE write_kind = 'add' AND outline_level IS NOT NULL
)
SELECT * FROM cells
WHERE coalesce(text_value, formula, link_url) IS NOT NULL OR number_value IS NOT NULL
