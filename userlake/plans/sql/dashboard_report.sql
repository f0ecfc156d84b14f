SELECT 'kpi' AS section, unnest(['total_usuarios', 'salario_medio', 'salario_max', 'salario_min']) AS label,
       unnest([total_usuarios, salario_medio, salario_max, salario_min]) AS value
FROM ({{salary_kpis}})
WHERE total_usuarios > 0
UNION ALL SELECT 'histogram', CAST(bin AS VARCHAR), "count" FROM ({{salary_histogram}})
UNION ALL SELECT 'top_cities', cidade, "count" FROM ({{top_cities}})
UNION ALL SELECT 'monthly', mes_cadastro, "count" FROM ({{monthly_signups}})
UNION ALL SELECT 'city_users', cidade, total_usuarios FROM ({{city_stats}})
UNION ALL SELECT 'city_salary', cidade, salario_medio FROM ({{city_stats}})
