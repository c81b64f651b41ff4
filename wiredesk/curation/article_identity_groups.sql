WITH RECURSIVE links AS (
    SELECT DISTINCT url, min(url) OVER (PARTITION BY regexp_extract(url, '^[^?#]*')) AS other
    FROM news_articles
    WHERE url IS NOT NULL
    UNION
    SELECT url, min(url) OVER (PARTITION BY source, title, publishedat::DATE)
    FROM news_articles
    WHERE url IS NOT NULL AND source IS NOT NULL AND title IS NOT NULL AND publishedat IS NOT NULL
), both_ways AS MATERIALIZED (
    SELECT url, other FROM links UNION SELECT other, url FROM links
), reached(url, origin) AS (
    SELECT url, url FROM links GROUP BY url HAVING min(other) = url
    UNION
    SELECT other, origin FROM reached JOIN both_ways USING (url)
)
SELECT url, min(origin) AS article_url, count(*) OVER (PARTITION BY min(origin)) AS group_urls
FROM reached
GROUP BY url
