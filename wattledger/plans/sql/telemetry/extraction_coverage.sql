WITH months AS (
    SELECT unnest(['2024_07', '2024_08', '2024_09', 'all']) AS month_label, *
    FROM (SELECT count(*) AS listed_tags, count(web_id) AS resolved_tags FROM tag_web_ids)
), landed AS (
    SELECT tag, unnest([printf('%d_%02d', data_year, data_month), 'all']) AS month_label
    FROM telemetry_monthly_landed
)
SELECT month_label, listed_tags, resolved_tags,
       printf('%.1f%%', coalesce(
           round_even(1000 * resolved_tags / nullif(listed_tags, 0), 0) / 10, 0)) AS resolved_share,
       count(tag) AS row_count, count(DISTINCT tag) AS tags_with_rows,
       coalesce(round_even(100 * count(tag) / nullif(resolved_tags, 0), 0) / 100, 0) AS rows_per_tag
FROM months LEFT JOIN landed USING (month_label)
GROUP BY month_label, listed_tags, resolved_tags
