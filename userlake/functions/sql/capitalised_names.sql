SELECT record_id, nome FROM ({{silver_users_transform}})
