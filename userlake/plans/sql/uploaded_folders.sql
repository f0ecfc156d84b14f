SELECT run_date, 'users/run_date=' || run_date AS folder, count(*) AS n_users
FROM ({{daily_upload_replace_day}})
GROUP BY run_date
