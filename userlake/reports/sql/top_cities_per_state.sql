SELECT estado, CAST(row_number() OVER (PARTITION BY estado ORDER BY n_rows DESC, cidade) AS INTEGER) AS place,
       cidade, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY estado) AS share
FROM (SELECT cidade, {{state_code}} AS estado, count(*) AS n_rows FROM raw_users WHERE cidade IS NOT NULL GROUP BY 1)
QUALIFY place <= 10
