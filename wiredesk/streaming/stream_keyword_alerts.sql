-- uses: decoded_messages
WITH wanted AS (
    SELECT rule_id, source, unnest(words) AS word, len(words) AS needed
    FROM (
        SELECT *, list_distinct(regexp_extract_all(lower(phrase), '[\pL\pN]+')) AS words
        FROM alert_rules
    )
), found AS (
    SELECT msg_partition, msg_offset, sent_at, title, source, url,
        unnest(list_distinct(regexp_extract_all(lower(title), '[\pL\pN]+'))) AS word
    FROM decoded_messages
    WHERE url IS NOT NULL
), matches AS (
    SELECT rule_id, needed, found.* EXCLUDE (word)
    FROM found JOIN wanted USING (word)
    WHERE wanted.source IS NULL OR wanted.source = found.source
    GROUP BY ALL
    HAVING count(*) = needed
)
SELECT rule_id, url, title, source, sent_at AS matched_at
FROM matches
QUALIFY row_number() OVER (
    PARTITION BY rule_id, url ORDER BY sent_at, msg_partition, msg_offset
) = 1
