SELECT *, format('R$ {:,.2f}', salario_medio) AS salario_medio_texto,
       format('R$ {:,.2f}', salario_max) AS salario_max_texto, format('R$ {:,.2f}', salario_min) AS salario_min_texto
FROM (SELECT count(*) AS total_usuarios, {{salary_figures}} FROM raw_users)
