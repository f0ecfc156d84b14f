WITH days AS (
    SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM landing_files
)
SELECT run_date, count(DISTINCT file_id) AS n_files,
       count(*) FILTER (is_good) AS n_good, count(*) FILTER (NOT is_good) AS n_bad,
       count(*) FILTER (is_good AND age NOT BETWEEN 18 AND 80) AS n_age_off,
       count(*) FILTER (is_good AND coalesce(gender, '') NOT IN ('M', 'F')) AS n_gender_off,
       count(*) FILTER (is_good AND run_date - registration_date NOT BETWEEN 0 AND 365) AS n_date_off
FROM days LEFT JOIN landing_files USING (run_date) LEFT JOIN ({{landed_lines}}) USING (run_date, file_id)
GROUP BY run_date
