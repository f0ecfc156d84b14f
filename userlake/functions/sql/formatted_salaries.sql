SELECT record_id, salario, if(isfinite(salario), format('R$ {:,.2f}', salario), NULL) AS salario_texto FROM raw_users
