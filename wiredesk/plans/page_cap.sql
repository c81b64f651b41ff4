-- uses: flatten_articles
SELECT * FROM flatten_articles WHERE list_rank <= 10
