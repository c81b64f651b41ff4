-- uses: daily_articles
SELECT source, published_day, articles, prior_articles, 7 * articles / prior_articles AS spike_ratio
FROM daily_articles
WHERE articles >= 5 AND prior_articles > 0 AND 7 * articles >= 3 * prior_articles
