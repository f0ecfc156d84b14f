SELECT mail_domain, count(*) AS n_rows, count(DISTINCT address) AS n_addresses,
       count(*) / sum(count(*)) OVER () AS share, {{mean_salary}}
FROM (
    SELECT salario, lower(trim(email, ' ')) AS address, split_part(address, '@', -1) AS mail_domain
    FROM raw_users
    WHERE contains(email, '@')
)
WHERE mail_domain <> ''
GROUP BY mail_domain
