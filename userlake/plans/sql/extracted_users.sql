SELECT id, nome, email, cidade, salario, data_cadastro FROM ({{users_json_ingest}})
