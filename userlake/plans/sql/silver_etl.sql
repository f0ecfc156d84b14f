SELECT response_id, pos, {{silver_columns}}
FROM (SELECT *, {{signup_time}} AS signed_up FROM ({{users_json_ingest}}))
