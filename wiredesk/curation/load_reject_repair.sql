-- uses: staged_records
WITH rejects AS (
    SELECT * FROM staged_records JOIN staged_files USING (file_path) WHERE NOT accepted
), rewritten AS (
    SELECT file_path, title, source, url, 'epoch_seconds' AS repair,
        make_timestamp(try_cast(shown AS BIGINT) * 1000000)::VARCHAR AS iso
    FROM rejects
    WHERE regexp_full_match(shown, '\d{10}')
    UNION ALL
    SELECT file_path, title, source, url, 'month_first',
        regexp_replace(shown, '^(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2')
    FROM rejects
    UNION ALL
    SELECT file_path, title, source, url, 'age',
        (modified_at + try_cast(shown AS INTERVAL))::VARCHAR
    FROM rejects
    WHERE regexp_full_match(shown, '\d{1,4} (minute|hour|day)s? ago')
    UNION ALL
    SELECT file_path, source, shown, title, 'url_first', url
    FROM rejects
    WHERE regexp_matches(title, '(?i)^https?://')
)
SELECT file_path, title, source,
    CASE WHEN regexp_full_match(
        iso, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN try_cast(regexp_replace(iso, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END AS publishedat,
    url, repair
FROM rewritten
WHERE publishedat IS NOT NULL
