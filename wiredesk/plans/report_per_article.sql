-- uses: extract_articles, current_articles
SELECT x.title AS title_x, x.source AS source_x, x.shown AS publishedat_x, x.url,
    y.title AS title_y, y.source AS source_y, y.publishedat AS publishedat_y, d.source_description
FROM extract_articles x
JOIN current_articles y ON x.url = y.url
LEFT JOIN source_directory d ON d.source = y.source
QUALIFY x.line_no = max(x.line_no) OVER (PARTITION BY x.url)
