SELECT cidade, count(*) AS "count", row_number() OVER (ORDER BY count(*) DESC, cidade) AS place
FROM raw_users
WHERE cidade IS NOT NULL
GROUP BY cidade
