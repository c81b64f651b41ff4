-- uses: headline_runs
SELECT headline, count(*) AS sources, len(list_distinct(flatten(list(urls)))) AS articles,
    any_value(leader) AS first_source, min(ran_at) AS first_published, max(delay_s) AS spread_s
FROM headline_runs
GROUP BY headline
HAVING sources >= 2
