-- uses: decoded_messages
SELECT date_trunc('hour', sent_at) AS window_start, category,
    count(*) AS messages, count(DISTINCT url) AS articles, count(*) - count(url) AS without_url
FROM decoded_messages LEFT JOIN source_directory USING (source)
GROUP BY ALL
