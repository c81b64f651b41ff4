WITH parts AS (
    SELECT url, count(*) AS table_rows,
        regexp_extract(
            split_part(url, '#', 1), '(?s)^[^/]*//([^/?]*)([^?]*)\??(.*)', ['host', 'path', 'query']
        ) AS part
    FROM news_articles
    WHERE regexp_matches(url, '^[hH][tT][tT][pP][sS]?://')
    GROUP BY url
), spelled AS (
    SELECT url, table_rows,
        [p FOR p IN string_split(part.query, '&') IF p <> '' AND NOT starts_with(p, 'utm_')]
            AS kept,
        regexp_replace(lower(part.host), '^www\.', '') || rtrim(part.path, '/')
            || if(len(kept) > 0, '?' || array_to_string(kept, '&'), '') AS canonical_url
    FROM parts
)
SELECT url, canonical_url, count(*) OVER (PARTITION BY canonical_url) AS variants, table_rows
FROM spelled
QUALIFY variants >= 2
