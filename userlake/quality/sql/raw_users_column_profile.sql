WITH cells AS (
    SELECT unnest(['id', 'nome', 'email', 'cidade', 'salario', 'data_cadastro']) AS column_name,
           unnest([
               CAST(id AS VARCHAR), nome, email, cidade, if(isnan(salario), NULL, CAST(salario + 0.0 AS VARCHAR)),
               data_cadastro
           ]) AS cell
    FROM raw_users
)
SELECT column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS n_missing, count(cell) AS n_distinct,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       CAST(max(length(cell)) FILTER (column_name NOT IN ('id', 'salario')) AS INTEGER) AS max_length
FROM (SELECT unnest(['id', 'nome', 'email', 'cidade', 'salario', 'data_cadastro']) AS column_name)
LEFT JOIN (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY 1, 2) USING (column_name)
GROUP BY column_name
