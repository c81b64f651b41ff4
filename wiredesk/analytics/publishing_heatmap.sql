WITH cells AS (
    SELECT category, isodow(publishedat)::INTEGER AS day_of_week,
        hour(publishedat)::INTEGER AS hour_of_day, count(DISTINCT url) AS articles
    FROM news_articles LEFT JOIN source_directory USING (source)
    WHERE publishedat IS NOT NULL AND url IS NOT NULL
    GROUP BY ALL
)
SELECT *, articles / sum(articles) OVER (PARTITION BY category) AS category_share FROM cells
