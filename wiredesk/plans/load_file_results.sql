-- uses: staged_records
WITH counts AS (
    SELECT file_path, count(accepted) AS rows_parsed,
        count(*) FILTER (accepted) AS rows_loaded, count(*) FILTER (NOT accepted) AS errors
    FROM staged_files LEFT JOIN staged_records USING (file_path)
    WHERE ends_with(file_path, '.csv')
    GROUP BY file_path
)
SELECT file_path,
    CASE WHEN errors = 0 THEN 'loaded' WHEN rows_loaded = 0 THEN 'failed' ELSE 'partial' END
        AS status,
    rows_parsed, rows_loaded, errors
FROM counts
