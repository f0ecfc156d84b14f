"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from userlake.schemas import TABLE_SCHEMAS
from userlake.session import empty_frame
from userlake.sources.lake import Lake


class StreamingJob(ABC):
    """Consumes one input table as a stream and incrementally updates tables in a lake.

    Progress and state are checkpointed in the lake. On restart, Spark replays the uncommitted
    micro-batch with the same batch ID, so :meth:`store` must be idempotent, even after a partial
    write. Together, checkpointing and idempotent writes provide exactly-once semantics.
    No job sets a watermark: rows can arrive weeks late and must not be dropped.
    """

    name: ClassVar[str]
    input_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, lake: Lake):
        self.lake = lake

    def transform(self, input_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`store`."""
        return input_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, input_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on any stream with the columns of ``input_table``.

        ``interval`` sets a processing-time trigger, such as ``"5 minutes"``. Without it, the query
        processes the currently available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(input_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.lake.root}/checkpoints/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self, input_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return :meth:`result`."""
        self.start(input_df).awaitTermination()
        return self.result()

    def _no_input(self) -> DataFrame:
        """Return an empty input DataFrame, used to derive the output schemas before any data is written."""
        return empty_frame(self.lake.spark, TABLE_SCHEMAS[self.input_table])

    def _append(
        self, stage: str, df: DataFrame, batch_id: int, *partition_by: str
    ) -> None:
        """Append rows partitioned by ``batch_id``, so a replayed micro-batch overwrites its own partitions."""
        self.lake.replace_partitions(
            stage,
            df.withColumn("batch_id", F.lit(batch_id)),
            [*partition_by, "batch_id"],
        )
