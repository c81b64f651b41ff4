-- uses: daily_articles
SELECT source, published_day, articles,
    articles - day_before AS day_change, last_seven / 7 AS average_7d
FROM daily_articles
