-- data_cadastro as an instant, or null if it is no ISO 8601 date or date-time.
CASE WHEN regexp_full_match(
    data_cadastro,
    '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
    || '(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?|[+-]18(:?00)?)?)?\s*'
) AND NOT regexp_matches(data_cadastro, '^\s*0000')
THEN TRY_CAST(regexp_extract(data_cadastro, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') AS TIMESTAMP)
    - to_minutes(
        CASE WHEN regexp_matches(data_cadastro, ':[\d.]+-') THEN -1 ELSE 1 END * (
            60 * coalesce(TRY_CAST(regexp_extract(data_cadastro, ':[\d.]+[+-](\d\d)', 1) AS INTEGER), 0)
            + coalesce(TRY_CAST(regexp_extract(data_cadastro, ':[\d.]+[+-]\d\d:?(\d\d)', 1) AS INTEGER), 0)
        )
    )
END
