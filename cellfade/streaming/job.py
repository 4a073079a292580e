"""Base class for streaming jobs.

Telemetry arrives months late and some clocks run years ahead, so no job sets a watermark: one faulty timestamp would
advance it past all valid readings. Instead, each micro-batch is written to stored tables under its batch ID, which
makes writes idempotent when Spark replays a batch after a failure.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellfade.sources.stored_table import StoredTable
from cellfade.workspace import short_lived_work

# By default Spark's file source ignores files over a week older than the newest one, which can include copied files.
UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``location``."""

    output_mode = "append"
    tables: tuple[StoredTable, ...]

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Update the stored tables with one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(
        self, stream: DataFrame, every: str | None = None, compact_every: int = 500
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at the interval ``every``, or process the available data and stop.

        Every ``compact_every`` batches of a table are compacted into one bundle, which limits what a read has to scan.
        """

        def process_batch(batch_df: DataFrame, batch: int) -> None:
            with short_lived_work(self.spark):
                self.apply(batch_df, batch)
            for table in self.tables:
                table.tidy(compact_every)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/progress")
            .foreachBatch(process_batch)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
