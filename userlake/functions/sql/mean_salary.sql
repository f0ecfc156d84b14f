avg(salario) FILTER (isfinite(salario)) AS salario_medio
