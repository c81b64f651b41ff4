-- uses: judged_polls
SELECT country, polled_at::DATE AS poll_day,
    count(*) AS polls,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status NOT BETWEEN 200 AND 299) AS http_errors,
    count(*) FILTER (http_status BETWEEN 200 AND 299 AND NOT good) AS bad_bodies,
    count(*) FILTER (good) AS good_polls,
    count(*) FILTER (good AND len(articles) = 0) AS empty_polls,
    coalesce(sum(len(articles)) FILTER (good), 0)::BIGINT AS articles_sent
FROM judged_polls
GROUP BY ALL
