-- Every poll, whether it is good, and the elements of its articles array.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS reply FROM feed_responses
)
SELECT poll_id, feed_id, polled_at, country, page_size, http_status,
    json_extract(reply, '$.articles[*]') AS articles,
    coalesce(
        http_status BETWEEN 200 AND 299
        AND json_type(reply) = 'OBJECT'
        AND coalesce(json_type(reply, '$.articles'), 'ARRAY') = 'ARRAY'
        AND len([
            a FOR a IN json_extract(reply, '$.articles[*]')
            IF coalesce(json_type(a), 'NULL') <> 'OBJECT'
                OR coalesce(json_type(a, '$.source'), 'OBJECT') <> 'OBJECT'
        ]) = 0,
        false
    ) AS good
FROM parsed
