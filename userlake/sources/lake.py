"""A data lake of named tables, called stages: ``<root>/stage=silver``, ``<root>/stage=raw`` and so on."""

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from userlake.session import empty_frame, scratch_folder
from userlake.sources import filesystem

log = logging.getLogger(__name__)

# Formats with native transactional overwrites. Their packages must be installed on the cluster.
_TRANSACTIONAL_FORMATS = {"delta"}


def partition_overwrite_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions present in ``df``.

    Spark stages the new files and swaps in the partition directories once the whole job succeeds, whereas
    a static overwrite clears the target before any rows are computed.
    """
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
    )


class Lake:
    """Reads and writes the stages under ``root``. Each is a plain directory that any engine can read."""

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet"):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.table_format = table_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch storage."""
        return cls(spark, scratch_folder(spark))

    def location(self, stage: str) -> str:
        """Return the directory of a stage."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", stage):
            raise ValueError(
                f"a stage name holds only letters, digits, '_' and '-': {stage!r}"
            )
        return f"{self.root}/stage={stage}"

    def exists(self, stage: str) -> bool:
        """Check whether the stage has been written."""
        return filesystem.exists(self.spark, self.location(stage))

    def read(self, stage: str, schema: StructType | None = None) -> DataFrame:
        """Read a stage. If ``schema`` is given and the stage does not exist, return an empty DataFrame."""
        if schema is None:
            return self.spark.read.format(self.table_format).load(self.location(stage))
        return self._load(
            stage, schema, [self.location(stage)] if self.exists(stage) else []
        )

    def read_partitions(
        self, stage: str, schema: StructType, column: str, values: Iterable[object]
    ) -> DataFrame:
        """Read the partitions matching ``values`` of the first partition column, without listing the others."""
        return self._load(stage, schema, self._partition_folders(stage, column, values))

    def replace(self, stage: str, df: DataFrame) -> int:
        """Overwrite a stage and return the number of rows written. A failed job leaves the existing data intact."""
        location = self.location(stage)
        metrics = Observation()
        observed = df.observe(metrics, F.count("*").alias("n_rows"))
        if self.table_format in _TRANSACTIONAL_FORMATS:
            observed.write.save(
                location, self.table_format, "overwrite", overwriteSchema=True
            )
        else:
            if "stage" in map(str.lower, df.columns):
                raise ValueError(
                    "the column name 'stage' is taken by the lake's folders"
                )
            partition_overwrite_writer(
                observed.withColumn("stage", F.lit(stage)), "stage"
            ).save(self.root, self.table_format)
            if not metrics.get["n_rows"]:
                self._write_empty(location, df.schema)
        log.info("wrote %d rows to %s", metrics.get["n_rows"], location)
        return metrics.get["n_rows"]

    def publish(self, stage: str, df: DataFrame) -> DataFrame:
        """Overwrite a stage and read it back from storage."""
        self.replace(stage, df)
        return self.read(stage, df.schema)

    def replace_partitions(
        self,
        stage: str,
        df: DataFrame,
        columns: Sequence[str],
        covering: Iterable[object] = (),
    ) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written.

        Partitions whose first column has a value in ``covering`` are truncated if ``df`` has no rows for that value.
        """
        metrics = Observation()
        observed = df.observe(
            metrics,
            F.count("*").alias("n_rows"),
            F.collect_set(columns[0]).alias("values"),
        )
        partition_overwrite_writer(observed, *columns).save(
            self.location(stage), self.table_format
        )
        for path in self._partition_folders(
            stage, columns[0], set(covering) - set(metrics.get["values"])
        ):
            self._write_empty(path, df.drop(*columns).schema)
        return metrics.get["n_rows"]

    def append(
        self, stage: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a stage without modifying its existing files."""
        df.write.save(
            self.location(stage), self.table_format, "append", list(partition_by)
        )

    def _load(self, stage: str, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, schema)
        df = self.spark.read.load(
            paths, self.table_format, schema, basePath=self.location(stage)
        )
        return df.to(schema.toNullable())

    def _partition_folders(
        self, stage: str, column: str, values: Iterable[object]
    ) -> list[str]:
        paths = (f"{self.location(stage)}/{column}={value}" for value in values)
        return [path for path in paths if filesystem.exists(self.spark, path)]

    def _write_empty(self, path: str, schema: StructType) -> None:
        empty_frame(self.spark, schema).write.save(path, self.table_format, "overwrite")
