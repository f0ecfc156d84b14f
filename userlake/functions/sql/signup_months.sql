SELECT record_id, mes_cadastro FROM ({{users_detail}})
