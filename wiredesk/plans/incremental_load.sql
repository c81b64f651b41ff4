-- uses: staged_records
SELECT title, source, publishedat, url FROM news_articles
UNION ALL
SELECT title, source, publishedat, url
FROM staged_records
WHERE accepted
    AND file_path NOT IN (SELECT file_path FROM load_ledger WHERE target_table = 'news_tables')
