SELECT record_id, ano_cadastro, mes_cadastro, dia_cadastro FROM ({{silver_users_transform}})
