SELECT location, CAST(floor(age / 10) * 10 AS INTEGER) AS age_from, count(*) AS n_users,
       count(*) FILTER (gender = 'M') AS n_male, count(*) FILTER (gender = 'F') AS n_female,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM daily_users
GROUP BY 1, 2
