SELECT CASE WHEN fetched_at < TIMESTAMP '2024-10-01' THEN 1 ELSE 2 END AS load_no,
       {{salary_band_label}} AS faixa_salario, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM ({{raw_rows}})
GROUP BY 1, 2
