-- Each page's payload, and whether its record is a response or revisits an equal payload.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        list_transform(
            range(32),
            lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + ('0b' || substr(unhex(sha1(payload))::BIT::VARCHAR, 1 + 5 * place, 5))::INTEGER
            ]
        ),
        ''
    ) AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
