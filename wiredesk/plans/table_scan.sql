SELECT title, source, publishedat, url FROM news_articles
