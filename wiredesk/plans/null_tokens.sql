-- uses: staged_fields
SELECT field_no, value AS token, count(*) AS fields
FROM staged_fields
WHERE value IN ('\N', 'NULL', '')
GROUP BY ALL
