SELECT run_id, array_to_string(list_transform(
    [name, email, CAST(age AS VARCHAR), gender, location, strftime(registration_date, '%Y-%m-%d')],
    lambda field: if(regexp_matches(field, '[",\r\n]'), '"' || replace(field, '"', '""') || '"', field)
), ',') AS csv_record
FROM daily_users
