SELECT {{silver_columns}}, record_id, fetched_at
FROM (SELECT *, {{signup_time}} AS signed_up FROM ({{latest_records}}))
