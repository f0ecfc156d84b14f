-- The silver columns of a record whose parsed sign-up time is signed_up.
id,
array_to_string(list_transform(string_split(lower(nome), ' '), lambda word: upper(word[1]) || word[2:]), ' ') AS nome,
lower(email) AS email,
cidade,
salario,
signed_up AS data_cadastro,
{{state_code}} AS estado,
{{salary_band_label}} AS faixa_salario,
CAST(year(signed_up) AS INTEGER) AS ano_cadastro,
CAST(month(signed_up) AS INTEGER) AS mes_cadastro,
CAST(day(signed_up) AS INTEGER) AS dia_cadastro,
CAST(DATE '2025-01-01' - CAST(signed_up AS DATE) AS INTEGER) AS idade_empresa_dias
