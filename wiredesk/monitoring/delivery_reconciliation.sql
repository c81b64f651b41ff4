-- uses: polled_articles, decoded_messages, bulk_load
WITH sightings AS (
    SELECT url, 1 AS hop FROM polled_articles
    UNION ALL SELECT url, 2 FROM decoded_messages WHERE json_type(doc, '$.url') = 'VARCHAR'
    UNION ALL SELECT url, 3 FROM bulk_load
    UNION ALL SELECT url, 4 FROM news_articles
)
SELECT url,
    count(*) FILTER (hop = 1) AS in_feed, count(*) FILTER (hop = 2) AS in_topic,
    count(*) FILTER (hop = 3) AS in_stage, count(*) FILTER (hop = 4) AS in_table,
    ['feed', 'topic', 'stage', 'table'][max(hop)] AS last_hop
FROM sightings
WHERE url IS NOT NULL
GROUP BY url
