-- uses: decoded_messages
SELECT url, title, source, publishedat,
    min(sent_at) OVER by_url AS first_seen, sent_at AS last_seen, count(*) OVER by_url AS messages
FROM decoded_messages
WHERE url IS NOT NULL
WINDOW by_url AS (PARTITION BY url)
QUALIFY row_number() OVER (by_url ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1
