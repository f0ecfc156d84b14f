SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*) AS n_rows,
       count(*) FILTER (nome <> raw_nome) AS n_nome_changed,
       count(*) FILTER (email <> raw_email) AS n_email_changed,
       count(*) FILTER (raw_date IS NOT NULL AND data_cadastro IS NULL) AS n_date_lost,
       count(*) FILTER (data_cadastro >= TIMESTAMP '2025-01-02') AS n_future,
       count(*) FILTER (estado = '') AS n_no_state,
       count(*) FILTER (salario IS NULL OR isnan(salario)) AS n_band_by_default
FROM (
    SELECT fetched_at, nome AS raw_nome, email AS raw_email, data_cadastro AS raw_date, {{silver_columns}}
    FROM ({{dated_rows}})
)
GROUP BY 1
