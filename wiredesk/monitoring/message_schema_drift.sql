-- uses: decoded_messages
WITH members AS (
    SELECT sent_at, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM decoded_messages
    WHERE json_type(doc) = 'OBJECT'
)
SELECT sent_at::DATE AS sent_day, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS messages, min(sent_at) AS first_sent_at,
    field_name IN ('title', 'source', 'publishedAt', 'url') AND kind IN ('VARCHAR', 'NULL')
        AS as_declared
FROM members
GROUP BY ALL
