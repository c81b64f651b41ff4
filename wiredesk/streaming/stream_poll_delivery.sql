-- uses: polled_articles, decoded_messages
SELECT p.poll_id, p.url, p.polled_at,
    min(m.sent_at) AS first_sent_at, count(m.sent_at) > 0 AS delivered
FROM polled_articles p
LEFT JOIN (SELECT * FROM decoded_messages WHERE json_type(doc, '$.url') = 'VARCHAR') m
    ON m.url = p.url AND m.sent_at BETWEEN p.polled_at AND p.polled_at + INTERVAL 10 MINUTE
WHERE p.url IS NOT NULL
GROUP BY ALL
