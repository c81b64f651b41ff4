-- uses: extract_members
WITH first_lines AS (
    SELECT line_no, (row_number() OVER (ORDER BY line_no))::INTEGER AS row_no
    FROM extract_lines
    WHERE NOT regexp_full_match(line_text, '\s*')
    QUALIFY row_no <= 5
), first_rows AS (
    SELECT *, (row_number() OVER (ORDER BY title, source, publishedat, url))::INTEGER AS row_no
    FROM news_articles
    QUALIFY row_no <= 5
)
SELECT 'extract' AS input_name, row_no, name AS column_name, value AS cell_text
FROM first_lines
CROSS JOIN (SELECT DISTINCT name FROM extract_members)
LEFT JOIN extract_members USING (line_no, name)
UNION ALL
SELECT 'table', row_no,
    unnest(['title', 'source', 'publishedat', 'url']),
    unnest([title, source, strftime(publishedat, '%Y-%m-%d %H:%M:%S'), url])
FROM first_rows
