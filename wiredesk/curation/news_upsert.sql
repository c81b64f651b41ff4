-- uses: current_articles, bulk_load
WITH incoming AS (
    SELECT url, title, source, publishedat
    FROM bulk_load
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY publishedat DESC NULLS LAST, title NULLS LAST, source NULLS LAST
    ) = 1
), changes AS (
    SELECT i.*, if(s.url IS NULL, 'inserted', 'updated') AS outcome
    FROM incoming i LEFT JOIN current_articles s ON i.url = s.url
    WHERE s.url IS NULL
        OR i.publishedat > s.publishedat
        OR (s.publishedat IS NULL AND i.publishedat IS NOT NULL)
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM current_articles WHERE url NOT IN (SELECT url FROM changes)
