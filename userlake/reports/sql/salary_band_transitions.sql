WITH bands AS (
    SELECT DISTINCT id, fetched_at, record_id, {{salary_band_label}} AS to_band
    FROM raw_users
    WHERE id IS NOT NULL AND isfinite(salario)
)
SELECT from_band, to_band, count(*) AS n_steps, count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share
FROM (SELECT to_band, lag(to_band) OVER (PARTITION BY id ORDER BY fetched_at, record_id) AS from_band FROM bands)
WHERE from_band IS NOT NULL
GROUP BY from_band, to_band
