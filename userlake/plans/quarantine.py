"""Quarantine records that would load into silver with missing or invalid values."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.functions.dates import parse_utc_date, tenure_days
from userlake.functions.salary import is_finite
from userlake.functions.text import state_code
from userlake.operators.records import deduplicate_records
from userlake.plans.silver import SILVER, to_silver
from userlake.session import run_concurrently
from userlake.sources.lake import Lake

REJECTED_RECORDS = "rejected_records"


def failed_checks(as_of: date | None = None) -> Column:
    """Return the comma-separated names of the columns that fail validation. Nulls always fail."""
    checks = {
        "id": F.col("id").isNotNull(),
        "nome": F.trim("nome") != "",
        "email": F.col("email").rlike(r"^[^@ ]+@[^@ ]+\z"),
        "cidade": state_code(F.col("cidade")) != "",
        "salario": is_finite(F.col("salario")) & (F.col("salario") >= 0),
        "data_cadastro": tenure_days(parse_utc_date(F.col("data_cadastro")), as_of)
        >= 0,
    }
    return F.concat_ws(
        ",",
        *(F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    )


def load_validated(
    records: DataFrame, lake: Lake, as_of: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate records, write each to either silver or quarantine, and return both stored tables.

    Quarantined records keep their original values and gain a ``failed_checks`` column.
    """
    # Duplicates have the same validation result, so each branch shuffles only its own rows to deduplicate.
    is_valid = failed_checks(as_of) == ""
    accepted = to_silver(deduplicate_records(records.filter(is_valid)), as_of)
    rejected = deduplicate_records(records.filter(~is_valid)).withColumn(
        "failed_checks", failed_checks(as_of)
    )
    silver, quarantine = run_concurrently(
        lake.spark,
        lambda: lake.publish(SILVER, accepted),
        lambda: lake.publish(REJECTED_RECORDS, rejected),
    )
    return silver, quarantine
