WITH users AS (
    SELECT id, cidade, lower(nome) AS name, CAST({{signup_time}} AS DATE) AS signup_day
    FROM ({{latest_records}})
    WHERE nome <> '' AND cidade <> ''
), pairs AS (
    SELECT later.id, earlier.id AS earlier_id, later.name AS a, earlier.name AS b
    FROM users later JOIN users earlier USING (cidade, signup_day)
    WHERE earlier.id < later.id AND abs(length(later.name) - length(earlier.name)) <= 1
)
SELECT id, min(earlier_id) AS first_id, count(*) AS n_matches FROM pairs WHERE {{code_point_distance}} <= 1 GROUP BY id
