SELECT title, source, publishedat, url, source_description,
    TIMESTAMP '2025-05-05 00:00:00' AS report_generated_at
FROM news_articles LEFT JOIN source_directory USING (source)
