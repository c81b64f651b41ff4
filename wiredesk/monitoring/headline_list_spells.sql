-- uses: poll_listings
WITH placed AS (
    SELECT *, poll_no - row_number() OVER (PARTITION BY feed_id, url ORDER BY poll_no) AS spell
    FROM poll_listings
    WHERE url IS NOT NULL
)
SELECT feed_id, url, arg_min(poll_id, poll_no) AS first_poll_id,
    min(polled_at) AS entered_at, max(polled_at) AS last_listed_at, count(*) AS polls,
    min(list_rank) AS best_rank, bool_or(poll_no = feed_polls) AS still_listed
FROM placed
GROUP BY feed_id, url, spell
