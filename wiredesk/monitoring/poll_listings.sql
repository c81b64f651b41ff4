-- Each good poll with its number in its feed, once per url that it lists, or once with a null url.
-- uses: judged_polls, polled_articles
WITH polls AS (
    SELECT poll_id, feed_id, polled_at,
        row_number() OVER (PARTITION BY feed_id ORDER BY polled_at, poll_id) AS poll_no,
        count(*) OVER (PARTITION BY feed_id) AS feed_polls
    FROM judged_polls
    WHERE good
), listed AS (
    SELECT poll_id, url, min(list_rank) AS list_rank
    FROM polled_articles
    WHERE url IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM polls LEFT JOIN listed USING (poll_id)
