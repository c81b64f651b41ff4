-- Every staged record as text, with its time if that is valid, and whether a load accepts it.
-- uses: staged_fields
WITH fields AS (
    SELECT * REPLACE (nullif(nullif(nullif(value, ''), 'NULL'), '\N') AS value) FROM staged_fields
), records AS (
    SELECT file_path, count(*)::INTEGER AS fields,
        max(value) FILTER (field_no = 1) AS title,
        max(value) FILTER (field_no = 2) AS source,
        max(value) FILTER (field_no = 3) AS shown,
        max(value) FILTER (field_no = 4) AS url
    FROM fields
    GROUP BY file_path, record_no
)
SELECT *,
    CASE WHEN regexp_full_match(
        shown, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN try_cast(regexp_replace(shown, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END AS publishedat,
    shown IS NULL OR publishedat IS NOT NULL AS accepted
FROM records
