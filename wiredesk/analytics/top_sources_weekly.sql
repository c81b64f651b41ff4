WITH weekly AS (
    SELECT date_trunc('week', publishedat)::DATE AS week_start, source,
        count(DISTINCT url) AS articles
    FROM news_articles
    WHERE source IS NOT NULL AND publishedat IS NOT NULL AND url IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT week_start,
        (row_number() OVER (PARTITION BY week_start ORDER BY articles DESC, source))::INTEGER
            AS source_rank,
        source, articles,
        articles / sum(articles) OVER (PARTITION BY week_start) AS article_share
    FROM weekly
)
SELECT now.*, earlier.source_rank AS previous_rank
FROM ranked now
LEFT JOIN ranked earlier ON earlier.source = now.source AND earlier.week_start = now.week_start - 7
WHERE now.source_rank <= 10
