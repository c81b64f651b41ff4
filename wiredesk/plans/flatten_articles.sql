-- uses: polled_articles
SELECT poll_id, list_rank, title, source, publishedat, url FROM polled_articles
