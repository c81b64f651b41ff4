-- uses: staged_records
SELECT shown AS publishedat, staged_records.publishedat AS published_time, count(*) AS records
FROM staged_records
WHERE shown IS NOT NULL
GROUP BY 1, 2
