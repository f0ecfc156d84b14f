WITH items AS (
    SELECT response_id, fetched_at, unnest(objects) AS item FROM ({{response_objects}})
), fields AS (
    SELECT response_id, fetched_at, unnest(json_keys(item)) AS field_name, unnest(json_type(item, '$.*')) AS kind
    FROM items
)
SELECT field_name,
       CASE kind WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                 WHEN 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS n_values, count(DISTINCT response_id) AS n_responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       field_name IN ('id', 'nome', 'email', 'cidade', 'salario', 'data_cadastro') AS is_expected
FROM fields
GROUP BY 1, 2
