SELECT record_id, {{silver_columns}}, fetched_at, arrived_at
FROM ({{dated_rows}})
