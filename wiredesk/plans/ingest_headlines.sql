-- uses: polled_articles
SELECT title, source, publishedat, url FROM polled_articles
