-- One row per article of a good poll.
-- uses: judged_polls
SELECT poll_id, feed_id, polled_at, country, list_rank::INTEGER AS list_rank,
    article ->> '$.title' AS title,
    article ->> '$.source.name' AS source,
    article ->> '$.publishedAt' AS publishedat,
    article ->> '$.url' AS url
FROM (
    SELECT * EXCLUDE (articles),
        unnest(articles) AS article, generate_subscripts(articles, 1) AS list_rank
    FROM judged_polls
    WHERE good
)
