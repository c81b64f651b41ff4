-- When each source first ran each headline, beside the headline's leader.
WITH worded AS (
    SELECT *, array_to_string(regexp_extract_all(lower(title), '[\pL\pN]+'), ' ') AS headline
    FROM news_articles
    WHERE source IS NOT NULL AND publishedat IS NOT NULL
), runs AS (
    SELECT headline, source, min(publishedat) AS ran_at, list(url) AS urls
    FROM worded
    WHERE headline <> ''
    GROUP BY ALL
)
SELECT *, first_value(source) OVER in_order AS leader,
    (epoch_us(ran_at) - epoch_us(first_value(ran_at) OVER in_order)) // 1000000 AS delay_s,
    ran_at <= first_value(ran_at) OVER in_order + INTERVAL 48 HOUR AS in_time
FROM runs
WINDOW in_order AS (PARTITION BY headline ORDER BY ran_at, source)
