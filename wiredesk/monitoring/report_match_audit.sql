-- uses: extract_articles
SELECT coalesce(x.url, y.url) AS url,
    coalesce(x.n, 0) AS extract_rows, coalesce(y.n, 0) AS table_rows,
    extract_rows * table_rows AS report_rows,
    CASE WHEN y.n IS NULL THEN 'extract_only' WHEN x.n IS NULL THEN 'table_only' ELSE 'both' END
        AS found_in
FROM (SELECT url, count(*) AS n FROM extract_articles GROUP BY url) x
FULL JOIN (SELECT url, count(*) AS n FROM news_articles GROUP BY url) y
    ON x.url IS NOT DISTINCT FROM y.url
