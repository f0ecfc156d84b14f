"""The landing area: daily users as CSV in ``<root>/users/run_date=<day>``."""

import logging
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType, StructField, StructType

from userlake.schemas import DAILY_USER_SCHEMA
from userlake.sources import filesystem, user_csv

log = logging.getLogger(__name__)

LANDED_USER_SCHEMA = StructType(
    [StructField("run_date", DateType()), *DAILY_USER_SCHEMA]
)


class LandingArea:
    """CSV files partitioned by ``run_date``. Writing a date overwrites only that partition."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{filesystem.qualify_path(spark, root)}/users"

    def location(self, run_date: date) -> str:
        """Return the partition path for ``run_date``."""
        return f"{self.folder}/run_date={run_date}"

    def days(self) -> list[date]:
        """List the landed run dates, using only the partition directory names."""
        return [
            date.fromisoformat(value)
            for value in filesystem.list_partition_values(
                self.spark, self.folder, "run_date"
            )
        ]

    def land(self, users: DataFrame) -> dict[date, str]:
        """Write users partitioned by ``run_date`` and return the path of each partition written."""
        observation = Observation()
        user_csv.write_users(
            users.observe(observation, F.collect_set("run_date").alias("days")),
            self.folder,
            "run_date",
        )
        partition_paths = {
            run_date: self.location(run_date)
            for run_date in sorted(observation.get["days"])
        }
        for run_date, path in partition_paths.items():
            log.info("landed %s at %s", run_date, path)
        return partition_paths

    def land_nothing(self, run_date: date) -> str:
        """Overwrite the ``run_date`` partition with a header-only file and return the partition path."""
        user_csv.write_empty_partition(self.spark, self.location(run_date))
        return self.location(run_date)

    def read(self) -> DataFrame:
        """Read all landed users with their ``run_date``; filtering on it prunes partitions."""
        return user_csv.read_users(self.spark, self.folder, LANDED_USER_SCHEMA)

    def files(
        self, reader: DataFrameReader | DataStreamReader | None = None
    ) -> DataFrame:
        """Read the unparsed files with the ``landing_files`` schema. Pass a streaming ``reader`` to get a stream."""
        raw_files = (
            (reader or self.spark.read)
            .schema("value string, run_date date")
            .text(self.folder, wholetext=True)
        )
        return raw_files.select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            "run_date",
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("csv_text"),
        )
