WITH days AS (
    SELECT CAST(unnest(generate_series(min(scheduled_date), max(scheduled_date), INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM daily_runs
)
SELECT run_date, if(run_id IS NULL, 'backfilled', 'kept') AS action, run_id AS kept_run_id,
       coalesce(n_rows, 100) AS n_users
FROM days
LEFT JOIN ({{final_uploads}}) USING (run_date)
LEFT JOIN (SELECT run_id, count(*) AS n_rows FROM daily_users GROUP BY 1) USING (run_id)
