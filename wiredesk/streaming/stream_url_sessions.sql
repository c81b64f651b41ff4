-- uses: decoded_messages
WITH marked AS (
    SELECT url, sent_at,
        sent_at > lag(sent_at) OVER (PARTITION BY url ORDER BY sent_at) + INTERVAL 30 MINUTE
            AS opens
    FROM decoded_messages
    WHERE url IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY url ORDER BY sent_at) AS session_no
    FROM marked
)
SELECT url, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS messages
FROM numbered
GROUP BY url, session_no
