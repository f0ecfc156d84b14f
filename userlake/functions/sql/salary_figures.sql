{{mean_salary}},
max(salario) FILTER (isfinite(salario)) AS salario_max,
min(salario) FILTER (isfinite(salario)) AS salario_min
