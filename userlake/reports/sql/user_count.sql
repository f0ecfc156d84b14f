SELECT count(*) AS total_usuarios FROM raw_users
