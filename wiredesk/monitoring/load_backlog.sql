WITH pairs AS (
    SELECT target_table, file_path FROM load_ledger
    UNION
    SELECT unnest(['news_tables', 'news_report_table']), file_path
    FROM staged_files
    WHERE ends_with(file_path, '.csv')
), counted AS (
    SELECT target_table, file_path,
        count(DISTINCT loaded_at) AS loads, max(loaded_at) AS last_loaded_at
    FROM pairs LEFT JOIN load_ledger USING (target_table, file_path)
    GROUP BY ALL
)
SELECT target_table, file_path,
    CASE
        WHEN loads = 0 THEN 'pending'
        WHEN file_text IS NULL THEN 'gone'
        WHEN loads > 1 THEN 'reloaded'
        ELSE 'loaded'
    END AS file_state,
    loads, last_loaded_at, strlen(file_text) AS size_bytes
FROM counted LEFT JOIN staged_files USING (file_path)
