SELECT file_path, strlen(file_text) AS size_bytes, md5(file_text) AS content_md5, modified_at,
    ends_with(file_path, '.csv') AS matches_pattern
FROM staged_files
