"""Backfill a streaming job from historical data, so that its tables and state are complete before it goes live."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellfade.sources import filesystem
from cellfade.streaming.job import UNLIMITED_FILE_AGE, StreamJob


def watch_table(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(filesystem.escape_glob(inbox))


def backfill(job: StreamJob, input_dfs: list[DataFrame], inbox: str) -> DataFrame:
    """Append each DataFrame to the job's inbox and process it, resuming from the checkpoint each time."""
    for df in input_dfs:
        df.write.mode("append").parquet(inbox)
        job.catch_up(watch_table(job.spark, inbox, df.schema))
    return job.result()
