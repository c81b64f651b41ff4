-- uses: extract_members
SELECT name AS field_name,
    CASE
        WHEN bool_and(kind = 'NULL') THEN 'string'
        WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
        WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
        WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'object'
        ELSE 'string'
    END AS field_type,
    count(*) AS lines_present,
    count(*) FILTER (kind = 'NULL') AS null_values,
    lower(name) || if(lower(name) IN ('title', 'source', 'publishedat'), '_x', '') AS report_name
FROM extract_members
GROUP BY name
