WITH spellings AS (
    SELECT cidade, count(*) AS n_rows,
           strip_accents(lower(trim(regexp_replace(cidade, '(?s)(/| - ).*', ''), ' '))) AS name,
           if(regexp_matches(cidade, '/| - '),
              strip_accents(lower(trim(regexp_extract(cidade, '(?s)(/| - )(.*)', 2), ' '))), NULL) AS code
    FROM raw_users
    WHERE cidade IS NOT NULL
    GROUP BY cidade
), candidates AS (
    SELECT cidade, n_rows, city_id, state_code, coalesce(strip_accents(lower(state_code)) = code, false) AS in_state
    FROM spellings LEFT JOIN cities ON strip_accents(lower(city_name)) = name
    QUALIFY in_state = bool_or(in_state) OVER (PARTITION BY cidade)
)
SELECT cidade, n_rows, CASE count(city_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       if(count(city_id) = 1, min(city_id), NULL) AS city_id,
       if(count(city_id) = 1, min(state_code), NULL) AS state_code
FROM candidates
GROUP BY cidade, n_rows
