-- uses: staged_records
SELECT file_path, fields, title, source, shown AS publishedat, url
FROM staged_records
WHERE fields <> 4
