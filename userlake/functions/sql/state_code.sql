regexp_extract(cidade, '/([A-Z]{2})(\r\n|\r|\n)?$', 1)
