-- uses: judged_polls
SELECT poll_id,
    CASE WHEN good THEN 200 ELSE 500 END AS status_code,
    CASE WHEN good THEN 'success' ELSE 'error' END AS status,
    CASE WHEN good THEN len(articles) END AS articles_sent,
    CASE
        WHEN good THEN NULL
        WHEN p.http_status IS NULL THEN 'the feed did not reply'
        WHEN p.http_status NOT BETWEEN 200 AND 299 THEN 'HTTP status ' || p.http_status
        WHEN articles IS NULL THEN 'the body is not one JSON object'
        WHEN json_type(body) <> 'OBJECT' THEN 'the body is not one JSON object'
        WHEN json_type(body, '$.articles') <> 'ARRAY' THEN 'articles is not an array'
        WHEN len([a FOR a IN articles IF json_type(a) = 'OBJECT']) < len(articles)
            THEN 'an article is not an object'
        ELSE 'an article''s source is not an object'
    END AS message
FROM judged_polls p JOIN feed_responses USING (poll_id)
