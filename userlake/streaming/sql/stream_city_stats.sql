SELECT cidade, n_rows, total_usuarios, salario_medio, CAST(if(place <= 10, place, NULL) AS INTEGER) AS top_place
FROM ({{city_stats}}) JOIN (SELECT cidade, "count" AS n_rows, place FROM ({{city_counts}})) USING (cidade)
