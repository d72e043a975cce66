-- Each page's payload and the kind of record that holds it.
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           payload_bytes >= 1000 AND page_id <> original AS is_revisit
    FROM pages
)
