-- uses: extract_articles
WITH timed AS (
    SELECT *,
    CASE WHEN regexp_full_match(
        shown, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN try_cast(regexp_replace(shown, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END AS publishedat
    FROM extract_articles
), pairs AS (
    SELECT y.source,
        x.title IS DISTINCT FROM y.title AS in_title,
        x.source IS DISTINCT FROM y.source AS in_source,
        x.publishedat IS DISTINCT FROM y.publishedat AS in_time
    FROM timed x JOIN news_articles y USING (url)
)
SELECT source, count(*) AS pairs,
    count(*) FILTER (in_title) AS title_conflicts,
    count(*) FILTER (in_source) AS source_conflicts,
    count(*) FILTER (in_time) AS time_conflicts,
    count(*) FILTER (in_title OR in_source OR in_time) AS any_conflicts
FROM pairs
GROUP BY source
