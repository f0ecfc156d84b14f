SELECT time_bucket(INTERVAL 5 MINUTES, fetched_at) AS period_start, count(*) AS total_usuarios, {{salary_figures}},
       count(*) FILTER (arrived_at > fetched_at + INTERVAL 300 SECONDS) AS n_late
FROM ({{raw_rows}})
GROUP BY 1
