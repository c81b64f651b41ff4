SELECT word, count(*) AS occurrences_estimate
FROM (SELECT unnest(regexp_extract_all(lower(title), '[\pL\pN]+')) AS word FROM news_articles)
WHERE length(word) >= 4
GROUP BY word
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
