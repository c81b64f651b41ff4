-- The article fields of every extract line that is a JSON object.
-- uses: extract_members
SELECT line_no,
    max(value) FILTER (lower(name) = 'title') AS title,
    max(value) FILTER (lower(name) = 'source') AS source,
    max(value) FILTER (lower(name) = 'publishedat') AS shown,
    max(value) FILTER (lower(name) = 'url') AS url
FROM extract_lines LEFT JOIN extract_members USING (line_no)
WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) END = 'OBJECT'
GROUP BY line_no
