WITH payloads AS (
    SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages
), digests AS (
    SELECT page_id,
           octet_length(payload) AS payload_bytes,
           CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM payloads
)
SELECT page_id,
       payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || substr(bits, place, 5) AS INTEGER) + 1]
           FOR place IN range(1, 160, 5)
       ], '') AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM first_id THEN first_id END AS refers_to
FROM digests
