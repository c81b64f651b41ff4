-- How many secrets of each generic kind every document holds, and a digest of their places.
WITH rules(rule_no, kind, pattern, secret_group, least_length) AS (
    VALUES
        (1, 'assign', '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2, 6),
        (2, 'access', 'AKIA[A-Z0-9]+', 0, 20),
        (3, 'hex', '[0-9a-f]+', 0, 24)
),
-- A stretch is a match with the text since the match before it, so lengths add up to places.
cut AS (
    SELECT doc_id, rules.*, regexp_extract_all(
        if(kind = 'assign', translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), text),
        '(?s).*?' || pattern
    ) AS stretches
    FROM documents, rules
),
matches AS (
    SELECT
        *,
        regexp_extract(stretch, pattern) AS matched,
        sum(length(stretch)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop
    FROM (
        SELECT * EXCLUDE (stretches), unnest(stretches) AS stretch, generate_subscripts(stretches, 1) AS place
        FROM cut
    )
),
spans AS (
    SELECT doc_id, rule_no, kind, stop - length(matched) AS start, stop
    FROM matches
    WHERE length(if(secret_group = 2, regexp_extract(matched, pattern, 2), matched)) >= least_length
)
SELECT
    doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rule_no), '')) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
