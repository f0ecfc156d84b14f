SELECT record_id, id, nome, email, cidade, salario, signed_up AS data_cadastro,
       strftime(signed_up, '%Y-%m') AS mes_cadastro
FROM ({{dated_rows}})
