-- uses: staged_records
SELECT file_path, title, source, shown AS publishedat, url FROM staged_records
