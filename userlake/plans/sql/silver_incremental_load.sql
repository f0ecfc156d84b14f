SELECT DISTINCT * EXCLUDE (fetched_at, arrived_at), year(arrived_at) || '-Q' || quarter(arrived_at) AS load_quarter
FROM ({{silver_users_transform}})
