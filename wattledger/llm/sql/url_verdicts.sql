WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (ruling, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), fits AS (
    SELECT page_id, domain || prefix AS rule, ruling
    FROM parts JOIN rules
        ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), judged AS (
    SELECT *, regexp_matches(host,
        '(^|[.@])(ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)'
        || '\.example\.(com|net|org)\.?(:\d*)?$') AS listed
    FROM parts LEFT JOIN fits USING (page_id)
)
SELECT page_id, host, path, rule, coalesce(ruling, if(listed, 'block', 'allow')) AS verdict, listed
FROM judged
