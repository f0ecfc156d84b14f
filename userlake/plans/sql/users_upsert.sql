WITH incoming AS (
    SELECT * FROM ({{users_json_ingest}})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
), versions AS (
    SELECT *, true AS is_incoming FROM incoming
    UNION ALL BY NAME
    SELECT *, false AS is_incoming FROM ({{latest_records}})
)
SELECT id, nome, email, cidade, salario, data_cadastro, fetched_at,
       CASE WHEN count(*) OVER (PARTITION BY id) = 1 THEN if(is_incoming, 'inserted', 'kept')
            ELSE if(is_incoming, 'updated', 'stale') END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, is_incoming DESC) = 1
