-- uses: poll_listings
WITH placed AS (
    SELECT *,
        lag(poll_no) OVER (PARTITION BY feed_id, url ORDER BY poll_no) AS last_listed,
        row_number() OVER (PARTITION BY url ORDER BY polled_at, poll_id) AS listing_no
    FROM poll_listings
)
SELECT poll_id, feed_id, count(url) AS urls,
    count(url) FILTER (last_listed = poll_no - 1) AS carried_over,
    count(url) FILTER (last_listed IS NULL) AS new_to_feed,
    count(url) FILTER (listing_no = 1) AS new_overall
FROM placed
GROUP BY ALL
