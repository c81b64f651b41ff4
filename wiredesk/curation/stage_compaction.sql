-- uses: staged_records
SELECT publishedat::DATE AS published_day, count(*) AS records,
    count(DISTINCT file_path) AS input_files, count(DISTINCT url) AS articles,
    min(publishedat) AS first_published, max(publishedat) AS last_published
FROM staged_records
WHERE accepted
GROUP BY 1
