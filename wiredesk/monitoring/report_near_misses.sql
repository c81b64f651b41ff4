-- uses: report_match_audit
WITH parts AS (
    SELECT *, regexp_extract(
        regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
        '(?is)^(https?)://([^/?#]*)([^?#]*)\??([^#]*)',
        ['scheme', 'host', 'path', 'query']
    ) AS part
    FROM report_match_audit
), spelled AS (
    SELECT *, regexp_replace(lower(part.host), '^www\.', '') || rtrim(part.path, '/') AS page,
        [p FOR p IN string_split(part.query, '&') IF p <> '' AND NOT starts_with(p, 'utm_')] AS kept
    FROM parts
    WHERE part.scheme <> ''
)
SELECT x.url, x.extract_rows, min(y.url) AS table_url, sum(y.table_rows)::BIGINT AS table_rows
FROM spelled x JOIN spelled y USING (page, kept)
WHERE x.table_rows = 0 AND y.table_rows > 0
GROUP BY ALL
