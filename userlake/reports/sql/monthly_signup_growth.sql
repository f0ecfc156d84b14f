WITH counted AS (
    SELECT {{state_code}} AS estado, date_trunc('month', signed_up) AS first_day, count(*) AS n
    FROM ({{dated_rows}})
    WHERE signed_up IS NOT NULL AND cidade IS NOT NULL
    GROUP BY 1, 2
), calendar AS (
    SELECT estado, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM counted
    GROUP BY estado
), filled AS (
    SELECT estado, first_day, coalesce(n, 0) AS n_signups FROM calendar LEFT JOIN counted USING (estado, first_day)
)
SELECT estado, strftime(first_day, '%Y-%m') AS mes_cadastro, n_signups,
       CAST(sum(n_signups) OVER in_order AS BIGINT) AS n_total,
       n_signups / nullif(lag(n_signups) OVER in_order, 0) AS month_ratio,
       n_signups / nullif(lag(n_signups, 12) OVER in_order, 0) AS year_ratio
FROM filled
WINDOW in_order AS (PARTITION BY estado ORDER BY first_day)
