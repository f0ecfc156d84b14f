SELECT CAST(floor(idade_empresa_dias / 90) * 90 AS INTEGER) AS tenure_from,
       count(*) FILTER (faixa_salario = 'Baixo') AS n_baixo, count(*) FILTER (faixa_salario = 'Médio') AS n_medio,
       count(*) FILTER (faixa_salario = 'Alto') AS n_alto,
       count(*) FILTER (faixa_salario = 'Muito Alto') AS n_muito_alto, {{mean_salary}}
FROM ({{silver_users_transform}})
WHERE idade_empresa_dias IS NOT NULL
GROUP BY 1
