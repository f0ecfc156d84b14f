WITH records AS (
    SELECT *, year(arrived_at) || '-Q' || quarter(arrived_at) AS arrival FROM ({{raw_rows}})
), current_users AS (
    SELECT load_quarter, cidade, salario
    FROM records JOIN (SELECT DISTINCT arrival AS load_quarter FROM records) ON arrival <= load_quarter
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_quarter, id ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT load_quarter, cidade, count(*) AS total_usuarios, {{mean_salary}}
FROM current_users
WHERE cidade IS NOT NULL
GROUP BY 1, 2
