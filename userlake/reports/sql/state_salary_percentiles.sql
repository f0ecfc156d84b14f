SELECT {{state_code}} AS estado, count(*) AS n_salaries,
       quantile_cont(salario, 0.10) AS p10, quantile_cont(salario, 0.25) AS p25, quantile_cont(salario, 0.50) AS p50,
       quantile_cont(salario, 0.75) AS p75, quantile_cont(salario, 0.90) AS p90, quantile_cont(salario, 0.99) AS p99
FROM raw_users
WHERE cidade IS NOT NULL AND isfinite(salario)
GROUP BY 1
