WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           max(page_id) OVER (PARTITION BY payload) AS largest_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < largest_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest_id, NULL) AS refers_to
FROM payloads
