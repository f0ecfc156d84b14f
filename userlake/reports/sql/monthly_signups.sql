SELECT strftime(signed_up, '%Y-%m') AS mes_cadastro, count(*) AS "count"
FROM ({{dated_rows}})
WHERE signed_up IS NOT NULL
GROUP BY 1
