-- uses: load_file_results
SELECT file_path,
    first_value(file_path) OVER (PARTITION BY file_text ORDER BY modified_at, file_path)
        AS first_path,
    rows_loaded AS doubled_rows
FROM staged_files JOIN load_file_results USING (file_path)
QUALIFY file_path <> first_path AND doubled_rows > 0
