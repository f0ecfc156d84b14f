WITH records AS (
    SELECT DISTINCT id, record_id, fetched_at, lower(email) AS email, cidade, salario
    FROM ({{raw_rows}})
    WHERE id IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER in_order = 1
              OR email IS DISTINCT FROM lag(email) OVER in_order
              OR cidade IS DISTINCT FROM lag(cidade) OVER in_order
              OR salario IS DISTINCT FROM lag(salario) OVER in_order AS is_start
    FROM records
    WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at, record_id)
), numbered AS (
    SELECT *, CAST(sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY id ORDER BY fetched_at, record_id) AS INTEGER)
              AS version_no
    FROM marked
)
SELECT id, version_no, email, cidade, salario, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS n_records
FROM numbered
GROUP BY id, version_no, email, cidade, salario
