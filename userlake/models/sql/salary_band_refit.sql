WITH RECURSIVE passes AS (
    SELECT 0 AS pass_no, CAST(3000 AS DOUBLE) AS low, CAST(6000 AS DOUBLE) AS middle, CAST(10000 AS DOUBLE) AS high
    UNION ALL
    SELECT pass_no + 1,
           coalesce((avg(salario) FILTER (band = 1) + avg(salario) FILTER (band = 2)) / 2, low),
           coalesce((avg(salario) FILTER (band = 2) + avg(salario) FILTER (band = 3)) / 2, middle),
           coalesce((avg(salario) FILTER (band = 3) + avg(salario) FILTER (band = 4)) / 2, high)
    FROM (
        SELECT passes.*, salario,
               list_position([salario <= low, salario <= middle, salario <= high, true], true) AS band
        FROM passes LEFT JOIN raw_users ON isfinite(salario)
        WHERE pass_no < 10
    )
    GROUP BY pass_no, low, middle, high
), bands AS (
    SELECT *, unnest([1, 2, 3, 4]) AS band, unnest(['Baixo', 'Médio', 'Alto', 'Muito Alto']) AS faixa_salario,
           unnest([low, middle, high, NULL]) AS upper_limit
    FROM passes
    WHERE pass_no = 10
)
SELECT faixa_salario, upper_limit, count(salario) AS n_salaries, avg(salario) AS salario_medio
FROM bands LEFT JOIN raw_users
  ON isfinite(salario) AND band = list_position([salario <= low, salario <= middle, salario <= high, true], true)
GROUP BY 1, 2
