SELECT record_id, lower(email) AS email FROM raw_users
