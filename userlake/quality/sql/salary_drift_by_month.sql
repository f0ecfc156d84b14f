WITH salaries AS (
    SELECT strftime(fetched_at, '%Y-%m') AS fetched_in, salario FROM ({{raw_rows}}) WHERE isfinite(salario)
), months AS (
    SELECT fetched_in AS fetch_month, count(*) AS n_salaries, lag(fetched_in) OVER in_order AS previous_month,
           lag(count(*)) OVER in_order AS n_previous
    FROM salaries
    GROUP BY fetched_in
    WINDOW in_order AS (ORDER BY fetched_in)
), gaps AS (
    SELECT fetch_month, n_salaries, previous_month,
           count(*) FILTER (fetched_in = fetch_month) OVER up_to / n_salaries
           - count(*) FILTER (fetched_in = previous_month) OVER up_to / n_previous AS gap
    FROM months JOIN salaries ON fetched_in IN (fetch_month, previous_month)
    WINDOW up_to AS (PARTITION BY fetch_month ORDER BY salario)
)
SELECT fetch_month, n_salaries, previous_month, max(abs(gap)) AS ks_distance FROM gaps GROUP BY 1, 2, 3
