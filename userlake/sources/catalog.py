"""Register directories as external tables so that they can be queried by name in SQL."""

import logging
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from userlake.session import scratch_folder
from userlake.sources import filesystem

log = logging.getLogger(__name__)

SILVER_TABLE = "users_silver"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, in the warehouse directory or at ``location``."""
    statement = f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(database)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(
            statement + " LOCATION {location}",
            location=filesystem.qualify_path(spark, location),
        )


def scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in scratch storage and return its name."""
    database = f"userlake_{uuid.uuid4().hex}"
    create_database(spark, database, scratch_folder(spark))
    return database


def register_table(
    spark: SparkSession,
    database: str,
    location: str,
    table: str = SILVER_TABLE,
    table_format: str = "parquet",
) -> str:
    """Register ``location`` as the external table ``database.table`` and return the qualified name.

    The database and table are created if missing; the schema is inferred from the files, and no data
    is copied. Call this again after an overwrite to refresh Spark's cached file listing and pick up
    schema changes. Raises ``ValueError`` if the table is already registered at another location, since
    queries would read the wrong data.
    """
    location = filesystem.qualify_path(spark, location)
    name = f"{_validate_identifier(database)}.{_validate_identifier(table)}"
    create_database(spark, database)
    if spark.catalog.tableExists(name):
        registered_location = table_location(spark, name)
        if registered_location != location:
            raise ValueError(
                f"{name} is registered for {registered_location}, not for {location}"
            )
        spark.catalog.refreshTable(name)
        if spark.table(name).dtypes == spark.read.load(location, table_format).dtypes:
            return name
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} has other columns than its files, and dropping it would delete them"
            )
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING {_validate_identifier(table_format)} LOCATION {{location}}",
        location=location,
    )
    log.info("%s reads %s", name, location)
    return name


def table_location(spark: SparkSession, name: str) -> str:
    """Return the storage location of a catalog table."""
    description = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    )
    uri = description.filter(F.col("col_name") == "Location").collect()[-1].data_type
    return filesystem.qualify_path(spark, unquote(uri))
