-- uses: staged_records
WITH expected AS (
    SELECT title, source, publishedat, url, count(*) AS expected_copies
    FROM staged_records
    WHERE accepted
        AND file_path IN (SELECT file_path FROM load_ledger WHERE target_table = 'news_tables')
    GROUP BY ALL
), present AS (
    SELECT (title, source, publishedat, url) AS article, count(*) AS copies FROM news_articles GROUP BY ALL
)
SELECT expected.*, coalesce(copies, 0) AS table_copies, expected_copies - table_copies AS added_copies
FROM expected LEFT JOIN present ON (title, source, publishedat, url) IS NOT DISTINCT FROM article
WHERE added_copies > 0
