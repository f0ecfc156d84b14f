CASE WHEN salario <= 3000 THEN 'Baixo' WHEN salario <= 6000 THEN 'Médio' WHEN salario <= 10000 THEN 'Alto'
     ELSE 'Muito Alto' END
