SELECT CAST(place AS INTEGER) AS place, cidade, "count" FROM ({{city_counts}}) WHERE place <= 10
