-- uses: judged_polls
WITH bounds AS (
    SELECT feed_id, polled_at AS opened FROM judged_polls WHERE good
    UNION
    SELECT feed_id, NULL FROM judged_polls
), stretches AS (
    SELECT *, lead(opened) OVER (PARTITION BY feed_id ORDER BY opened NULLS FIRST) AS closed
    FROM bounds
)
SELECT feed_id, opened AS last_good_at, closed AS next_good_at,
    count(*) FILTER (
        NOT good AND coalesce(polled_at > opened, true) AND coalesce(polled_at < closed, true)
    ) AS failed_polls
FROM stretches JOIN judged_polls USING (feed_id)
GROUP BY feed_id, opened, closed
HAVING coalesce(closed > opened + INTERVAL 15 MINUTE, failed_polls > 0)
