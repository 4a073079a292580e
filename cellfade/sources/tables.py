"""Schemas and loaders for the Parquet tables in a telemetry warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellfade.schema import HISTORY_SCHEMA, READING_SCHEMA

TABLE_SCHEMAS = {
    "readings": HISTORY_SCHEMA,
    "new_readings": HISTORY_SCHEMA,
    "data_files": "path string, modified_at timestamp_ntz, content string",
    "upload_files": "upload_id long, uploaded_at timestamp_ntz, path string, content string",
    "refresh_runs": "run_id long, triggered_at timestamp_ntz, run_type string",
}


def table_location(tables_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{tables_dir}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load a warehouse table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(tables_dir, name)
    )


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw historical readings, which are typed but not cleaned."""
    return load_table(spark, tables_dir, "readings")


def split_into_periods(
    df: DataFrame, timestamp_col: str, n_periods: int
) -> list[DataFrame]:
    """Split all rows into at most ``n_periods`` disjoint date ranges with similar row counts, oldest first."""
    day = F.to_date(timestamp_col)
    quantiles = [i / n_periods for i in range(1, n_periods)]
    end_dates = (
        set(df.agg(F.percentile_approx(day, quantiles)).first()[0] or [])
        if quantiles
        else set()
    )
    period_index = sum(
        (F.when(day > F.lit(end_date), 1).otherwise(0) for end_date in end_dates),
        F.lit(0),
    )
    return [df.filter(period_index == i) for i in range(len(end_dates) + 1)]


def empty_table(spark: SparkSession, schema: StructType = READING_SCHEMA) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).limit(0).selectExpr(*null_exprs)
