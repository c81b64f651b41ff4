-- uses: ingest_headlines
WITH stripped AS (
    SELECT regexp_replace(COLUMNS(*), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM ingest_headlines
), landed(title, source, shown, url) AS (
    SELECT nullif(nullif(nullif(COLUMNS(*), ''), 'NULL'), '\N') FROM stripped
)
SELECT title, source,
    CASE WHEN regexp_full_match(
        shown, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN try_cast(regexp_replace(shown, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END AS publishedat,
    url
FROM landed
WHERE shown IS NULL OR publishedat IS NOT NULL
