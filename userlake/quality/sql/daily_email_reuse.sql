SELECT run_id, count(*) AS n_rows, count(DISTINCT address) AS n_emails,
       count(DISTINCT address) FILTER (run_id = first_run) AS n_new,
       CAST(sum(n_new) OVER (ORDER BY run_id) AS BIGINT) AS n_total
FROM (SELECT run_id, lower(email) AS address, min(run_id) OVER (PARTITION BY address) AS first_run FROM daily_users)
GROUP BY run_id
