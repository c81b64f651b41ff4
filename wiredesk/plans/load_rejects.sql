-- uses: staged_records
SELECT file_path, title, source, shown AS publishedat, url,
    CASE WHEN lower(shown) = 'publishedat' THEN 'header' ELSE 'bad_time' END AS reason
FROM staged_records
WHERE NOT accepted
