SELECT * EXCLUDE (is_good) FROM ({{landed_lines}}) WHERE is_good
