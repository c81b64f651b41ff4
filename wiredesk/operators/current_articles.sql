-- The current row of each url in the news table.
SELECT url, title, source, publishedat
FROM news_articles
WHERE url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY publishedat DESC NULLS LAST, title NULLS LAST, source NULLS LAST
) = 1
