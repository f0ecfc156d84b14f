WITH records AS (
    SELECT DISTINCT record_id, cidade, salario FROM raw_users WHERE cidade IS NOT NULL AND isfinite(salario)
), quartiles AS (
    SELECT cidade, list(salario ORDER BY salario)[(count(*) + 3) // 4] AS q1,
           list(salario ORDER BY salario)[(3 * count(*) + 3) // 4] AS q3
    FROM records
    GROUP BY cidade
)
SELECT record_id, cidade, salario, q1, q3,
       CASE WHEN salario < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN salario > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM records JOIN quartiles USING (cidade)
WHERE side IS NOT NULL
