-- Every member of every extract line that is a JSON object.
WITH parsed AS (
    SELECT line_no, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM extract_lines
), members AS (
    SELECT line_no, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS member
    FROM parsed
    WHERE json_type(doc) = 'OBJECT'
)
SELECT line_no, name, member ->> '$' AS value, coalesce(json_type(member), 'NULL') AS kind
FROM members
