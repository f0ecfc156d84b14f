SELECT {{silver_columns}}
FROM ({{dated_rows}})
