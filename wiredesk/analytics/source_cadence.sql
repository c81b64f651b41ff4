WITH firsts AS (
    SELECT source, min(publishedat) AS published
    FROM news_articles
    WHERE source IS NOT NULL AND url IS NOT NULL AND publishedat < TIMESTAMP '2025-04-28'
    GROUP BY source, url
), gaps AS (
    SELECT *,
        (epoch_us(published) - epoch_us(lag(published) OVER in_order)) // 1000000 AS gap
    FROM firsts
    WINDOW in_order AS (PARTITION BY source ORDER BY published)
)
SELECT source, count(*) AS articles, max(published) AS last_published,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_s,
    max(gap) AS longest_gap_s,
    max(published) < TIMESTAMP '2025-04-28' - INTERVAL 168 HOUR AS is_silent
FROM gaps
GROUP BY source
