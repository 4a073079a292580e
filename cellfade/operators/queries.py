"""Queries on a directory of tables for each step of the standard analysis and its two reports."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators import cleaning, columns, means, rates
from cellfade.schema import M_VS, REQUIRED_NAMES, SOURCE_FILE, TEMPERATURE, TIME, UNIT
from cellfade.sources import csv_files
from cellfade.sources.tables import (
    empty_table,
    load_readings,
    load_table,
    table_location,
)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the fourteen optional columns from the ingested readings."""
    return columns.drop_optional_columns(load_readings(spark, tables_dir))


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the six analysed columns of the ingested readings, in canonical order."""
    return columns.select_in_order(load_readings(spark, tables_dir))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the required fields of every line of the archived data files from strings to their declared types."""
    status_df = csv_files.with_validation_status(
        load_table(spark, tables_dir, "data_files")
    )
    return columns.cast_to_schema(
        csv_files.extract_columns_by_header(status_df, ["path"]).select(
            "path", *REQUIRED_NAMES
        )
    )


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enforce the declared six-column schema on the incoming batch. Fails if the batch is incompatible."""
    return columns.conform_to_schema(
        spark.read.parquet(table_location(tables_dir, "new_readings"))
    )


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the analysed columns of the ingested readings and the incoming batch, keeping duplicates."""
    dfs = (
        columns.select_in_order(load_table(spark, tables_dir, name))
        for name in ("readings", "new_readings")
    )
    return columns.union_by_name(empty_table(spark), *dfs)


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop readings with a null or NaN in any required column."""
    return cleaning.drop_nulls(align_columns(spark, tables_dir))


def drop_zero_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop readings with a zero or null in any required column. NaN passes this filter."""
    return cleaning.drop_zeros(align_columns(spark, tables_dir))


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the six analysed columns and the battery capacity of each clean reading."""
    return rates.with_capacity(cleaning.clean(align_columns(spark, tables_dir)))


def battery_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the capacity of each ingested row, before any cleaning; null for rows without a charge."""
    return rates.with_capacity(load_readings(spark, tables_dir)).select(
        SOURCE_FILE, UNIT, TIME, "capacity"
    )


def lag_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each clean reading's timestamp with that of its unit's previous reading."""
    lagged_df = rates.with_predecessor(load_readings(spark, tables_dir))
    return lagged_df.select(UNIT, TIME, rates.PREV_TIME)


def lag_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each clean reading's capacity with that of its unit's previous reading."""
    lagged_df = rates.with_predecessor(load_readings(spark, tables_dir))
    return lagged_df.select(UNIT, TIME, "capacity", rates.PREV_CAPACITY)


def degradation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the rate table: each clean reading with its predecessor and the capacity lost per second between them."""
    return rates.build_rate_table(load_readings(spark, tables_dir))


def first_reading_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each clean reading's velocity, which is 0 for a unit's first reading and null for a timestamp tie."""
    rates_df = degradation_rate(spark, tables_dir)
    return rates_df.select(
        UNIT, TIME, rates_df[rates.PREV_TIME].isNull().alias("is_first"), "velocity"
    )


def drop_zero_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rates averaged in the reports, excluding first readings, timestamp ties and unchanged capacities."""
    return rates.rated(load_readings(spark, tables_dir)).select(
        UNIT, TIME, TEMPERATURE, M_VS, "velocity"
    )


def mean_rate_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean capacity loss rate at each ambient temperature."""
    return means.ranked_dimension_report(
        rates.rated(load_readings(spark, tables_dir)), "temperature"
    )


def mean_rate_by_m_vs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean capacity loss rate at each value of m_vs."""
    return means.ranked_dimension_report(
        rates.rated(load_readings(spark, tables_dir)), "m_vs"
    )


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute both reports in one pass over the readings, each sorted by ascending key."""
    return means.sort_report(
        means.health_report(rates.rated(load_readings(spark, tables_dir)))
    )


def report_keeping_zero_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute both reports, treating a temperature or m_vs of 0 as valid."""
    return means.health_report(
        rates.rated(load_readings(spark, tables_dir), nonzero=cleaning.NONZERO_COLUMNS)
    )
