"""Silver-layer transform that cleans and enriches raw user records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.functions.dates import (
    parse_timestamp,
    signup_date_parts,
    tenure_days,
    utc_date,
)
from userlake.functions.salary import salary_band
from userlake.functions.text import clean_email, clean_name, state_code
from userlake.schemas import API_USER_SCHEMA

SILVER = "silver"

DERIVED_COLUMNS = (
    "estado",
    "faixa_salario",
    "ano_cadastro",
    "mes_cadastro",
    "dia_cadastro",
    "idade_empresa_dias",
)
SILVER_COLUMNS = (*API_USER_SCHEMA.names, *DERIVED_COLUMNS)


def to_silver(
    records: DataFrame, as_of: date | None = None, strict_dates: bool = False
) -> DataFrame:
    """Clean the name, email and signup timestamp columns and append ``DERIVED_COLUMNS``.

    Preserves all rows and other columns and requires no shuffle, so it also supports streaming DataFrames.
    Tenure is computed relative to ``as_of`` (default: today). An unparseable signup timestamp becomes null,
    or fails the job if ``strict_dates`` is set.
    """
    cleaned_columns = {
        "nome": clean_name(F.col("nome")),
        "email": clean_email(F.col("email")),
        "data_cadastro": parse_timestamp(F.col("data_cadastro"), strict_dates),
    }
    signup_date = utc_date(F.col("data_cadastro"))
    derived_columns = {
        "estado": state_code(F.col("cidade")),
        "faixa_salario": salary_band(F.col("salario")),
        **signup_date_parts(signup_date),
        "idade_empresa_dias": tenure_days(signup_date, as_of),
    }
    return records.withColumns(cleaned_columns).withColumns(derived_columns)
