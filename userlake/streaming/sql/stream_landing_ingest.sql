SELECT run_date, count(DISTINCT file_id) AS n_files, count(*) FILTER (is_good) AS n_good,
       count(*) FILTER (NOT is_good) AS n_bad, avg(age) FILTER (is_good) AS mean_age
FROM landing_files LEFT JOIN ({{landed_lines}}) USING (run_date, file_id)
GROUP BY run_date
