-- uses: poll_novelty
SELECT feed_id, count(*) AS good_polls,
    count(*) FILTER (new_to_feed = 0) AS idle_polls,
    count(*) FILTER (urls > 0 AND new_to_feed = urls) AS all_new_polls,
    sum(new_to_feed)::BIGINT AS articles,
    sum(new_overall)::BIGINT AS found_first
FROM poll_novelty
GROUP BY feed_id
