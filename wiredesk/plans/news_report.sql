-- uses: extract_articles
SELECT x.title AS title_x, x.source AS source_x, x.shown AS publishedat_x, x.url,
    y.title AS title_y, y.source AS source_y, y.publishedat AS publishedat_y
FROM extract_articles x JOIN news_articles y ON x.url IS NOT DISTINCT FROM y.url
