SELECT count(*) AS files_staged, count(*) FILTER (ends_with(file_path, '.csv')) AS files_matching
FROM staged_files
