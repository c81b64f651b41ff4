SELECT a.source, count(*) AS table_rows,
    count(DISTINCT (title, publishedat, url)) AS distinct_rows,
    count(DISTINCT url) AS articles,
    count(*) FILTER (replace(coalesce(title, ''), ' ', '') = '') AS missing_titles,
    count(*) - count(publishedat) AS missing_times,
    count(*) - count(url) AS missing_urls,
    min(publishedat) AS first_published, max(publishedat) AS last_published,
    count(d.source) > 0 AS in_directory
FROM news_articles a LEFT JOIN source_directory d ON a.source = d.source
GROUP BY a.source
