SELECT *, {{signup_time}} AS signed_up FROM ({{raw_rows}})
