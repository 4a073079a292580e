"""Run the full analysis on a data folder or on landed readings, and publish the results."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators.means import health_report
from cellfade.operators.rates import rated
from cellfade.sources import csv_files, folders, results
from cellfade.workspace import materialize


def validate_folder(
    spark: SparkSession, data_folder: str, report_root: str
) -> DataFrame:
    """Validate every entry in a data folder, and report the rejected files under ``report_root``.

    The validation results are materialized, so that all downstream steps see the same snapshot of the folder.
    """
    validation_results = materialize(
        csv_files.with_validation_status(folders.list_folder(spark, data_folder))
    )
    results.publish_rejects(csv_files.rejected_files(validation_results), report_root)
    return validation_results


def refresh(
    readings: DataFrame, result_root: str, output_format: results.Form = "csv"
) -> None:
    """Recompute both results from all readings and overwrite the published ones. Idempotent."""
    results.publish(health_report(rated(readings)), result_root, output_format)


def analyze_folder(
    spark: SparkSession,
    data_folder: str,
    result_root: str,
    output_format: results.Form = "csv",
) -> None:
    """Publish the mean loss rate by m_vs and by temperature for a folder of CSV files with differing headers."""
    validation_results = validate_folder(spark, data_folder, result_root)
    refresh(
        csv_files.materialize_valid_rows(csv_files.read_typed_rows(validation_results)),
        result_root,
        output_format,
    )
