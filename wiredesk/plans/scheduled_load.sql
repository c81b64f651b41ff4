-- uses: load_file_results
SELECT (SELECT count(*) FROM staged_files) AS files_staged,
    count(*) AS files_processed,
    coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
    coalesce(sum(errors), 0)::BIGINT AS errors
FROM load_file_results
WHERE file_path NOT IN (SELECT file_path FROM load_ledger WHERE target_table = 'news_tables')
