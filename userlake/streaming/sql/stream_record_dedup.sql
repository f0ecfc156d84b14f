SELECT DISTINCT * FROM ({{raw_rows}})
