-- uses: extract_articles, stream_topic_to_warehouse
SELECT nullif(x.title, '') AS title_x, nullif(x.source, '') AS source_x,
    nullif(x.shown, '') AS publishedat_x, nullif(x.url, '') AS url,
    nullif(y.title, '') AS title_y, nullif(y.source, '') AS source_y,
    strftime(y.publishedat, '%Y-%m-%d %H:%M:%S') AS publishedat_y
FROM extract_articles x
JOIN (FROM news_articles UNION ALL FROM stream_topic_to_warehouse) y ON x.url IS NOT DISTINCT FROM y.url
