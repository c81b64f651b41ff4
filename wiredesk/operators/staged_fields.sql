-- Every field of every record in the staged CSV files, raw and as a value.
WITH split AS (
    SELECT file_path,
        regexp_extract_all(file_text || chr(10), '[ \t]*(?:"(?:[^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM staged_files
    WHERE ends_with(file_path, '.csv')
), tokens AS (
    SELECT file_path, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split
), numbered AS (
    SELECT file_path, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS record_no
    FROM tokens
), trimmed AS (
    SELECT *, trim(raw, ' ' || chr(9)) AS bare FROM numbered
)
SELECT file_path, record_no,
    (row_number() OVER (PARTITION BY file_path, record_no ORDER BY place))::INTEGER AS field_no,
    raw,
    CASE WHEN bare LIKE '"%"' THEN replace(bare[2:-2], '""', '"') ELSE bare END AS value
FROM trimmed
QUALIFY bare <> '' OR count(*) OVER (PARTITION BY file_path, record_no) > 1
