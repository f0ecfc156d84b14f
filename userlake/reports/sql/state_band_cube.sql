SELECT coalesce(state, 'ALL') AS estado, coalesce(band, 'ALL') AS faixa_salario, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, {{mean_salary}}, min(salario) FILTER (isfinite(salario)) AS salario_min,
       max(salario) FILTER (isfinite(salario)) AS salario_max
FROM (SELECT *, coalesce({{state_code}}, '') AS state, {{salary_band_label}} AS band FROM raw_users)
GROUP BY CUBE (state, band)
HAVING count(*) > 0
