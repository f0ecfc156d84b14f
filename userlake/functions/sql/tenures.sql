SELECT record_id, idade_empresa_dias FROM ({{silver_users_transform}})
