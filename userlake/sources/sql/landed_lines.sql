-- The lines after the header that are not empty, with their fields and whether they are good.
WITH lines AS (
    SELECT file_id, run_date, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line FROM landing_files
), split AS (
    SELECT file_id, run_date,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r]*),){6}') AS has_six_fields,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM lines
    WHERE line <> ''
)
SELECT file_id, run_date, fields[1] AS name, fields[2] AS email, TRY_CAST(fields[3] AS INTEGER) AS age,
       fields[4] AS gender, fields[5] AS location, TRY_CAST(fields[6] AS DATE) AS registration_date,
       coalesce(has_six_fields AND regexp_full_match(fields[3], '\d{1,3}')
                AND regexp_full_match(fields[6], '\d{4}-\d\d-\d\d') AND year(registration_date) > 0, false) AS is_good
FROM split
