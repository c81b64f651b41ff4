-- uses: decoded_messages
WITH marked AS (
    SELECT url, title, sent_at, row_number() OVER in_order AS place,
        title IS DISTINCT FROM lag(title) OVER in_order AS opens
    FROM decoded_messages
    WHERE url IS NOT NULL AND title IS NOT NULL
    WINDOW in_order AS (PARTITION BY url ORDER BY sent_at, msg_partition, msg_offset)
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY url ORDER BY place))::INTEGER
        AS version_no
    FROM marked
)
SELECT url, version_no, title, min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to,
    count(*) AS messages
FROM numbered
GROUP BY url, version_no, title
