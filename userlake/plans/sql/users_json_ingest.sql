SELECT response_id, CAST(place - 1 AS INTEGER) AS pos,
       CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN json_type(item, '$.nome') = 'VARCHAR' THEN item ->> '$.nome' END AS nome,
       CASE WHEN json_type(item, '$.email') = 'VARCHAR' THEN item ->> '$.email' END AS email,
       CASE WHEN json_type(item, '$.cidade') = 'VARCHAR' THEN item ->> '$.cidade' END AS cidade,
       CASE WHEN json_type(item, '$.salario') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(item ->> '$.salario' AS DOUBLE) END AS salario,
       CASE WHEN json_type(item, '$.data_cadastro') = 'VARCHAR' THEN item ->> '$.data_cadastro' END AS data_cadastro,
       fetched_at
FROM (
    SELECT response_id, fetched_at, unnest(objects) AS item, generate_subscripts(objects, 1) AS place
    FROM ({{response_objects}})
)
