-- uses: load_file_results
SELECT count(*) AS files_processed,
    coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
    coalesce(sum(errors), 0)::BIGINT AS errors
FROM load_file_results
