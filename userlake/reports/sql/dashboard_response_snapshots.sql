WITH records AS (
    {{users_json_ingest}}
), leaders AS (
    SELECT response_id, cidade AS top_cidade
    FROM records
    WHERE cidade IS NOT NULL
    GROUP BY response_id, cidade
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY count(*) DESC, cidade) = 1
)
SELECT response_id, count(pos) > 0 AS has_data, count(pos) AS total_usuarios, {{salary_figures}}, top_cidade
FROM api_responses LEFT JOIN records USING (response_id) LEFT JOIN leaders USING (response_id)
GROUP BY response_id, top_cidade
