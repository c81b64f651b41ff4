WITH daily AS (
    SELECT published_day, word, count(DISTINCT url) AS articles
    FROM (
        SELECT publishedat::DATE AS published_day, url,
            unnest(regexp_extract_all(lower(title), '[\pL\pN]+')) AS word
        FROM news_articles
        WHERE publishedat IS NOT NULL AND url IS NOT NULL
    )
    GROUP BY ALL
), scored AS (
    SELECT d.published_day, d.word, d.articles,
        coalesce(sum(e.articles), 0)::BIGINT AS prior_articles,
        7 * (d.articles + 1) / (prior_articles + 7) AS trend_score
    FROM daily d
    LEFT JOIN daily e ON e.word = d.word AND d.published_day - e.published_day BETWEEN 1 AND 7
    WHERE d.articles >= 3
    GROUP BY 1, 2, 3
)
SELECT published_day,
    (row_number() OVER (
        PARTITION BY published_day ORDER BY trend_score DESC, articles DESC, word
    ))::INTEGER AS word_rank,
    word, articles, prior_articles, trend_score
FROM scored
QUALIFY word_rank <= 10
