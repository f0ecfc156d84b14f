SELECT coalesce(estado, '') AS estado, faixa_salario, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(DISTINCT email) AS n_emails, {{mean_salary}}
FROM ({{silver_etl}})
GROUP BY 1, 2
