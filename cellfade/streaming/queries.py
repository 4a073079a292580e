"""Backfill the streaming jobs from a directory of tables.

Rows are replayed period by period in their original arrival order, including late-arriving files. The job is stopped
and restarted between periods. Each function returns the job's stored output after the final period.
"""

from pyspark.sql import DataFrame, SparkSession

from cellfade.schema import LOADED_AT, REQUIRED_NAMES, SOURCE_FILE
from cellfade.sources import archives, filesystem
from cellfade.sources.tables import load_readings, load_table, split_into_periods
from cellfade.streaming.backfill import backfill
from cellfade.streaming.intake import DistinctReadingStream, FolderStream
from cellfade.streaming.job import StreamJob
from cellfade.streaming.monitoring import (
    CapacityAlertStream,
    HourlyCapacityStream,
    LatestStateStream,
)
from cellfade.streaming.rates import RateStream, ReportStream, UploadReportStream
from cellfade.workspace import work_folder

_N_PERIODS = 3


def _backfill_readings(
    job_cls: type[StreamJob], spark: SparkSession, tables_dir: str
) -> DataFrame:
    period_dfs = split_into_periods(
        load_readings(spark, tables_dir), LOADED_AT, _N_PERIODS
    )
    batches = [df.select(SOURCE_FILE, *REQUIRED_NAMES) for df in period_dfs]
    return backfill(
        job_cls(spark, work_folder(spark, "stream")),
        batches,
        work_folder(spark, "inbox"),
    )


def stream_csv_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest cleaned rows exactly once as data files arrive in a watched directory."""
    input_dir = filesystem.make_folder(spark, work_folder(spark, "data"))
    job = FolderStream(spark, work_folder(spark, "stream"), input_dir)
    for files_df in split_into_periods(
        load_table(spark, tables_dir, "data_files"), "modified_at", _N_PERIODS
    ):
        archives.unpack(files_df.filter(archives.has_safe_path()), input_dir)
        job.catch_up(job.arrivals())
    return job.result()


def stream_uploads_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update both result tables as uploads arrive and supersede earlier ones."""
    batches = split_into_periods(
        load_table(spark, tables_dir, "upload_files"), "uploaded_at", _N_PERIODS
    )
    job = UploadReportStream(spark, work_folder(spark, "stream"))
    return backfill(job, batches, work_folder(spark, "inbox")).drop("n_rates")


def stream_degradation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the rate table, recomputing any rate that follows a late-arriving reading."""
    return _backfill_readings(RateStream, spark, tables_dir)


def stream_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both result tables after every batch instead of once a day."""
    return _backfill_readings(ReportStream, spark, tables_dir)


def stream_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate cleaned readings across overlapping exports."""
    return _backfill_readings(DistinctReadingStream, spark, tables_dir)


def stream_hourly_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate hourly capacity and temperature metrics per unit."""
    return _backfill_readings(HourlyCapacityStream, spark, tables_dir)


def stream_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest state per unit. Late or duplicate rows never overwrite newer values."""
    return _backfill_readings(LatestStateStream, spark, tables_dir)


def stream_capacity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the days on which a battery's capacity first dropped 10% below its previous peak."""
    return _backfill_readings(CapacityAlertStream, spark, tables_dir)
