-- uses: message_lags
WITH firsts AS (
    SELECT source, lag_s
    FROM message_lags
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY sent_at, msg_partition, msg_offset) = 1
)
SELECT source, count(*) AS articles, count(*) FILTER (lag_s < 0) AS negative_lags,
    list_sort(list(lag_s))[(count(*) + 1) // 2] AS median_lag_s,
    list_sort(list(lag_s))[(95 * count(*) + 99) // 100] AS p95_lag_s,
    max(lag_s) AS max_lag_s
FROM firsts
WHERE lag_s IS NOT NULL
GROUP BY source
