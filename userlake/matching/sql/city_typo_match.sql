WITH labels AS (
    SELECT city_id, city_name || '/' || state_code AS suggestion, lower(suggestion) AS b FROM cities
), spellings AS (
    SELECT cidade, count(*) AS n_rows, lower(cidade) AS a
    FROM raw_users
    WHERE cidade IS NOT NULL AND cidade NOT IN (SELECT suggestion FROM labels)
    GROUP BY cidade
), near AS MATERIALIZED (
    -- Taking all other than ASCII characters as equal can only lower the distance.
    SELECT cidade, city_id, suggestion, a, b
    FROM (SELECT *, regexp_replace(a, '[^ -~]', '?', 'g') AS plain_a FROM spellings)
    JOIN (SELECT *, regexp_replace(b, '[^ -~]', '?', 'g') AS plain_b FROM labels)
      ON length(a) BETWEEN length(b) - 2 AND length(b) + 2 AND levenshtein(plain_a, plain_b) <= 2
), nearest AS (
    SELECT cidade, city_id, suggestion, CAST({{code_point_distance}} AS INTEGER) AS distance
    FROM near
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY cidade ORDER BY distance, city_id) = 1
)
SELECT cidade, n_rows, city_id, suggestion, distance FROM spellings LEFT JOIN nearest USING (cidade)
