WITH pairs AS (
    SELECT DISTINCT url, source,
        CASE WHEN regexp_matches(url, '^[hH][tT][tT][pP][sS]?://') THEN
            regexp_replace(lower(regexp_extract(url, '//([^/?#]*)', 1)), '^www\.', '')
        END AS host
    FROM news_articles
    WHERE url IS NOT NULL
), votes AS (
    SELECT host, source, count(*) AS votes, sum(count(*)) OVER (PARTITION BY host) AS host_votes
    FROM pairs
    WHERE source IS NOT NULL
    GROUP BY host, source
)
SELECT url, host, coalesce(max(host_votes), 0)::BIGINT AS host_votes,
    max(votes.source) FILTER (2 * votes > votes.host_votes) AS filled_source
FROM pairs LEFT JOIN votes USING (host)
WHERE pairs.source IS NULL
GROUP BY url, host
