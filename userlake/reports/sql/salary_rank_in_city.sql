SELECT id, cidade, salario, count(*) OVER (PARTITION BY cidade) AS n_city,
       rank() OVER (PARTITION BY cidade ORDER BY salario DESC) AS salary_rank,
       cume_dist() OVER (PARTITION BY cidade ORDER BY salario) AS share_at_or_below
FROM ({{latest_records}})
WHERE cidade IS NOT NULL AND isfinite(salario)
