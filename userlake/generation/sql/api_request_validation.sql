SELECT request_id, coalesce(n_users, 10) AS n_asked, if(n_asked BETWEEN 1 AND 1000, 200, 400) AS status_code,
       CASE WHEN n_asked < 1 THEN 'O número de registros deve ser maior que 0'
            WHEN n_asked > 1000 THEN 'O número máximo de registros é 1000' END AS detail,
       if(status_code = 200, n_asked, 0) AS n_granted
FROM api_requests
