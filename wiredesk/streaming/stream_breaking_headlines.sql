-- uses: decoded_messages
WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        array_to_string(regexp_extract_all(lower(title), '[\pL\pN]+'), ' ') AS headline,
        source
    FROM decoded_messages
    WHERE source IS NOT NULL
)
SELECT window_start, headline, count(DISTINCT source) AS sources, count(*) AS messages
FROM windowed
WHERE headline <> ''
GROUP BY ALL
HAVING sources >= 3
