"""Compact the history into weekly partitions by reading time, so that time-range queries can prune partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.battery import epoch_week
from cellfade.schema import SOURCE_FILE, TIME, UNIT
from cellfade.sources import filesystem

TABLE_FOLDER = "readings_by_week"
UNDATED_WEEK = -1


def compact_by_week(readings: DataFrame, output_root: str) -> DataFrame:
    """Overwrite ``<output_root>/readings_by_week`` with all rows unchanged, and return the written table.

    Rebalancing merges a small week into one file and splits a large one over several tasks. Within a file rows are
    sorted by unit and time, which compresses well and lets a scan for one unit skip most row groups.
    """
    location = f"{output_root}/{TABLE_FOLDER}"
    readings_with_week = readings.withColumn(
        "week", F.when(F.col(TIME) > 0, epoch_week()).otherwise(UNDATED_WEEK)
    )
    (
        readings_with_week.hint("rebalance", "week")
        .sortWithinPartitions("week", UNIT, TIME)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("week")
        .parquet(location)
    )
    return readings.sparkSession.read.schema(readings_with_week.schema).parquet(
        filesystem.escape_glob(location)
    )


def week_summary(table: DataFrame) -> DataFrame:
    """Return the row, unit and file counts and the time range for each week of the compacted table."""
    partial_stats = table.groupBy(
        "week", UNIT, SOURCE_FILE, F.col("_metadata.file_name").alias("stored_file")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min(TIME).alias("min_time"),
        F.max(TIME).alias("max_time"),
    )
    return partial_stats.groupBy("week").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(UNIT).alias("n_units"),
        F.count_distinct(SOURCE_FILE).alias("n_source_files"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.count_distinct("stored_file").alias("n_stored_files"),
    )
