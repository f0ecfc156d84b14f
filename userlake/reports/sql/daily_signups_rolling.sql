SELECT cidade, signup_date, n_signups,
       CAST(sum(n_signups) OVER (in_order RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS n_7d,
       CAST(sum(n_signups) OVER (in_order RANGE INTERVAL 29 DAYS PRECEDING) AS BIGINT) AS n_30d
FROM (
    SELECT cidade, CAST(signed_up AS DATE) AS signup_date, count(*) AS n_signups
    FROM ({{dated_rows}})
    WHERE signed_up IS NOT NULL AND cidade IS NOT NULL
    GROUP BY 1, 2
)
WINDOW in_order AS (PARTITION BY cidade ORDER BY signup_date)
