SELECT cidade, {{mean_salary}}, count(id) AS total_usuarios FROM raw_users WHERE cidade IS NOT NULL GROUP BY 1
