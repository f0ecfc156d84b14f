SELECT record_id, {{signup_time}} AS data_cadastro FROM raw_users
