WITH counted AS (
    SELECT run_id, age, gender, count(*) AS n
    FROM daily_users
    WHERE age BETWEEN 18 AND 80 AND gender IN ('M', 'F')
    GROUP BY 1, 2, 3
), grid AS (
    SELECT run_id, age, unnest(['M', 'F']) AS gender
    FROM (SELECT run_id, unnest(generate_series(18, 80)) AS age FROM counted GROUP BY run_id)
), cells AS (
    SELECT run_id, gender, age, coalesce(n, 0) AS observed, sum(observed) OVER (PARTITION BY run_id) AS n_run,
           sum(observed) OVER (PARTITION BY run_id, age) AS n_age,
           sum(observed) OVER (PARTITION BY run_id, gender) AS n_gender, n_age * n_gender / n_run AS expected
    FROM grid LEFT JOIN counted USING (run_id, age, gender)
)
SELECT run_id, CAST(sum(observed) AS BIGINT) AS n_rows,
       sum(pow(n_age - n_run / 63, 2) / (n_run / 63)) FILTER (gender = 'M') AS age_chi2,
       sum(pow(n_gender - n_run / 2, 2) / (n_run / 2)) FILTER (age = 18) AS gender_chi2,
       sum(pow(observed - expected, 2) / nullif(expected, 0)) AS independence_chi2
FROM cells
GROUP BY run_id
