-- uses: staged_records
SELECT title, source, publishedat, url FROM staged_records WHERE accepted
