-- uses: headline_runs
SELECT leader, source AS follower, count(*) AS headlines, avg(delay_s) AS mean_delay_s
FROM headline_runs
WHERE in_time AND source <> leader
GROUP BY ALL
