-- uses: current_articles
SELECT *
FROM current_articles
JOIN (
    SELECT url, count(*) AS copies, count(DISTINCT (title, source, publishedat)) AS versions
    FROM news_articles
    GROUP BY url
) USING (url)
