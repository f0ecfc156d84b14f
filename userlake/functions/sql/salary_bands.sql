SELECT record_id, salario, {{salary_band_label}} AS faixa_salario FROM raw_users
