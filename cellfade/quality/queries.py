"""Data quality reports over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.quality import audits, files, overlaps, timeline
from cellfade.sources import csv_files
from cellfade.sources.tables import load_readings, load_table
from cellfade.workspace import materialize, work_folder


def _validate_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.with_validation_status(load_table(spark, tables_dir, "data_files"))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each distinct header in the data folder, its file and row counts, and when it was first and last seen."""
    return files.summarize_header_layouts(_validate_data_files(spark, tables_dir))


def scan_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each CSV file's column types and flag mismatches with the declared schema."""
    return files.infer_column_types(_validate_data_files(spark, tables_dir))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every CSV line that cleaning would drop, with its location and the reason, so that it can be repaired."""
    return files.check_lines(
        _validate_data_files(spark, tables_dir), work_folder(spark, "lines")
    ).quarantine


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each file's ingested rows by outcome: dropped by a given rule, or used to compute a rate."""
    return audits.build_cleaning_funnel(load_readings(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the twenty declared columns by month, showing which are populated and numeric."""
    return audits.monthly_profile(load_readings(spark, tables_dir))


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the readings that each file of the next delivery would add and remove."""
    return audits.diff_delivery(
        load_readings(spark, tables_dir), load_table(spark, tables_dir, "new_readings")
    )


def approx_heavy_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters: units with so many readings that they dominate the unweighted means."""
    return audits.find_heavy_hitter_units(load_readings(spark, tables_dir))


def timestamp_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find (unit, timestamp) keys with multiple readings: harmless duplicates and conflicts that affect the rates."""
    return timeline.find_timestamp_conflicts(load_readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize, by load date, the readings that arrived after newer ones and so changed published rates."""
    return timeline.summarize_late_arrivals(load_readings(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find long gaps spanned by a single rate, and whether the unit sent no data or its readings were dropped."""
    return timeline.find_long_gaps(load_readings(spark, tables_dir))


def frozen_gauge_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of unchanged battery gauge values, and whether the vehicle was moving during each."""
    return timeline.find_stuck_gauges(load_readings(spark, tables_dir))


def fill_missing_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing temperatures from the same unit's neighbouring readings."""
    return timeline.impute_temperatures(load_readings(spark, tables_dir))


def overlapping_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find groups of files that contain the same readings under different names."""
    return overlaps.file_groups(load_readings(spark, tables_dir))
