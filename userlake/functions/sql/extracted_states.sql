SELECT record_id, cidade, {{state_code}} AS estado FROM raw_users
