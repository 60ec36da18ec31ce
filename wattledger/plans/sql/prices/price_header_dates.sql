WITH attempts AS (
    SELECT portfolio_id, column_id, title,
           unnest(['/', '-', '\.']) AS mark, unnest([1, 2, 3]) AS turn
    FROM snapshot_columns WHERE is_current AND sheet_name = 'Price Thresholds'
), runs AS (
    SELECT *, regexp_split_to_array(regexp_extract(title,
        '(?:^|[^\pL\pN_])(\d{1,2}' || mark || '\d{1,2}' || mark || '\d{2,4})(?:$|[^\pL\pN_])', 1),
        '\D') AS part
    FROM attempts
), years AS (
    SELECT *, CASE WHEN len(part[3]) = 2 THEN if(part[3] < '69', '20', '19') || part[3]
                   WHEN len(part[3]) = 4 THEN nullif(part[3], '0000') END AS year_text
    FROM runs
), dated AS (
    SELECT portfolio_id, column_id, title,
           CASE WHEN title = 'Before 12/16/24' THEN DATE '2024-10-01'
                ELSE arg_min(try_cast(year_text || '-' || part[1] || '-' || part[2] AS DATE), turn)
           END AS effective_date
    FROM years
    GROUP BY portfolio_id, column_id, title
)
SELECT *, count(effective_date) OVER (PARTITION BY portfolio_id, effective_date) > 1 AS shares_date
FROM dated
