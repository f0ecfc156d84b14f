WITH snapshots AS (
    SELECT *, fetched_at < TIMESTAMP '2024-10-01' AS is_old FROM ({{dated_rows}})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_old, id ORDER BY fetched_at DESC, record_id DESC) = 1
), compared AS (
    SELECT coalesce(a.id, b.id) AS id,
           concat_ws(
               ',',
               if(lower(a.nome) IS DISTINCT FROM lower(b.nome), 'nome', NULL),
               if(lower(a.email) IS DISTINCT FROM lower(b.email), 'email', NULL),
               if(a.cidade IS DISTINCT FROM b.cidade, 'cidade', NULL),
               if(a.salario IS DISTINCT FROM b.salario, 'salario', NULL),
               if(a.signed_up IS DISTINCT FROM b.signed_up, 'data_cadastro', NULL)
           ) AS differing,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                WHEN differing = '' THEN 'same' ELSE 'changed' END AS change_kind
    FROM (SELECT * FROM snapshots WHERE is_old) a FULL JOIN (SELECT * FROM snapshots WHERE NOT is_old) b ON a.id = b.id
)
SELECT id, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns FROM compared
