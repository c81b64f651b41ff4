WITH titles AS (
    SELECT title, regexp_extract_all(lower(title), '[\pL\pN]+') AS words, list(source) AS sources
    FROM (SELECT DISTINCT title, source FROM news_articles)
    GROUP BY title
    HAVING len(words) > 0
), postings AS (
    SELECT title, word, size, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT title, unnest(words) AS word, len(words) AS size FROM titles)
    GROUP BY title, word, size
), terms AS (
    SELECT rule_id, source, unnest(list_distinct(regexp_extract_all(lower(phrase), '[\pL\pN]+')))
        AS word
    FROM alert_rules
), scores AS (
    SELECT rule_id, title,
        sum(
            ln(1 + ((SELECT count(*) FROM titles) - d + 0.5::DOUBLE) / (d + 0.5)) * 2.2 * f
            / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM titles)))
        ) AS score
    FROM terms JOIN postings USING (word) JOIN titles USING (title)
    WHERE source IS NULL OR list_contains(sources, source)
    GROUP BY rule_id, title
)
SELECT rule_id,
    (row_number() OVER (PARTITION BY rule_id ORDER BY round(score, 9) DESC, title))::INTEGER
        AS hit_rank,
    title, score
FROM scores
QUALIFY hit_rank <= 10
