SELECT (3 - grouping(category) - grouping(country) - grouping(source))::INTEGER AS depth,
    category, country, source,
    count(*) AS table_rows, count(DISTINCT url) AS articles, count(DISTINCT source) AS sources
FROM news_articles LEFT JOIN source_directory USING (source)
GROUP BY ROLLUP (category, country, source)
