-- Distinct urls per source and day, beside those of the day before and of the week before.
WITH daily AS (
    SELECT source, publishedat::DATE AS published_day, count(DISTINCT url) AS articles
    FROM news_articles
    WHERE source IS NOT NULL AND publishedat IS NOT NULL AND url IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT d.*, d.published_day - e.published_day AS days_ago, e.articles AS earlier
    FROM daily d JOIN daily e USING (source)
)
SELECT source, published_day, articles,
    sum(if(days_ago = 1, earlier, 0))::BIGINT AS day_before,
    sum(if(days_ago BETWEEN 0 AND 6, earlier, 0))::BIGINT AS last_seven,
    sum(if(days_ago BETWEEN 1 AND 7, earlier, 0))::BIGINT AS prior_articles
FROM spans
GROUP BY ALL
