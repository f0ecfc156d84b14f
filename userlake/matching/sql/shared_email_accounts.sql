SELECT lower(trim(email, ' ')) AS address, count(DISTINCT id) AS n_ids, min(id) AS first_id,
       count(DISTINCT record_id) AS n_records, count(DISTINCT email) AS n_spellings
FROM raw_users
WHERE id IS NOT NULL AND contains(email, '@')
GROUP BY 1
HAVING n_ids > 1
