-- uses: decoded_messages
WITH judged AS (
    SELECT date_trunc('hour', sent_at) AS window_start, source, url,
        coalesce(window_start + INTERVAL 70 MINUTE <= max(sent_at) OVER earlier, false) AS too_late
    FROM decoded_messages
    WINDOW earlier AS (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT window_start, category,
    count(*) FILTER (NOT too_late) AS messages,
    count(DISTINCT url) FILTER (NOT too_late) AS articles,
    count(*) FILTER (NOT too_late AND url IS NULL) AS without_url,
    count(*) FILTER (too_late) AS late_messages
FROM judged LEFT JOIN source_directory USING (source)
GROUP BY ALL
