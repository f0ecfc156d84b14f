SELECT DISTINCT record_id, failed_checks = '' AS accepted, failed_checks
FROM (
    SELECT record_id, concat_ws(
        ',',
        if(id IS NOT NULL, NULL, 'id'),
        if(trim(nome, ' ') <> '', NULL, 'nome'),
        if(regexp_full_match(email, '[^@ ]+@[^@ ]+'), NULL, 'email'),
        if({{state_code}} <> '', NULL, 'cidade'),
        if(isfinite(salario) AND salario >= 0, NULL, 'salario'),
        if(CAST(signed_up AS DATE) <= DATE '2025-01-01', NULL, 'data_cadastro')
    ) AS failed_checks
    FROM ({{dated_rows}})
)
