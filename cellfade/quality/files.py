"""Quality checks on raw CSV files: header layouts, column types, and lines that cleaning would drop.

Each check takes files with their validation status, from either a folder listing or an archive.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.functions import csv_text
from cellfade.functions.numbers import is_decimal, parse_strict_integer
from cellfade.operators.columns import select_without_inlining
from cellfade.schema import REQUIRED_COLUMNS, REQUIRED_NAMES, SOURCE_FILE
from cellfade.sources import csv_files, filesystem

CHECKED_FOLDER = "checked_lines"

# Inferred types, ordered from narrowest to widest.
_TYPES = ("bigint", "double", "string")


def summarize_header_layouts(validated_files: DataFrame) -> DataFrame:
    """Report schema drift: file and row counts for each distinct header, and when it was first and last seen."""
    files = validated_files.filter(
        F.col("status").isin(csv_files.ACCEPTED, "bad_header") & (F.col("n_bytes") > 0)
    )
    line_counts = csv_files.read_data_lines(files, ["path"]).groupBy("path").count()
    return (
        files.withColumn("header", F.array_join("names", "|"))
        .join(line_counts.hint("shuffle_hash"), "path", "left")
        .groupBy("header")
        .agg(
            F.count("*").alias("n_files"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
            F.count_if(F.col("status") == csv_files.ACCEPTED).alias("n_usable"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )


def infer_column_types(validated_files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each accepted file and compare it with the declared type."""
    files = csv_files.accepted(validated_files)
    cells = (
        csv_files.read_data_lines(files, ["path"])
        .select(
            "path", F.posexplode(csv_text.split_cells("line")).alias("position", "cell")
        )
        .withColumn("text", F.nullif("cell", F.lit("")))
    )
    type_rank = (
        F.when(parse_strict_integer("text").isNotNull(), _TYPES.index("bigint"))
        .when(is_decimal("text") | (F.trim("text") == "NaN"), _TYPES.index("double"))
        .when(F.isnotnull("text"), _TYPES.index("string"))
    )
    column_stats = cells.groupBy("path", "position").agg(
        F.count("text").alias("n_values"), F.max(type_rank).alias("width")
    )

    declared_types = F.map_from_arrays(
        F.lit([column.header for column in REQUIRED_COLUMNS]),
        F.lit([column.data_type.simpleString() for column in REQUIRED_COLUMNS]),
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(_TYPES)), F.col("width")), F.lit("string")
    )
    return (
        files.select("path", F.posexplode("names").alias("position", "column_name"))
        .join(column_stats.hint("shuffle_hash"), ["path", "position"], "left")
        .select(
            "path",
            "position",
            "column_name",
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
            inferred_type.alias("inferred_type"),
            (inferred_type == declared_types[F.col("column_name")]).alias(
                "as_declared"
            ),
        )
    )


class CheckedLines(NamedTuple):
    """Line validation results. Every data line of the accepted files is in exactly one of the two DataFrames."""

    clean: DataFrame
    quarantine: DataFrame


def check_lines(validated_files: DataFrame, output_root: str) -> CheckedLines:
    """Split lines into typed clean rows and quarantined lines with their location and first validation error.

    Both tables are partitions of ``<output_root>/checked_lines``, which is overwritten in one pass over the files.
    """
    files = validated_files.withColumn(SOURCE_FILE, F.col("path"))
    lines = csv_files.extract_columns_by_header(
        files, [SOURCE_FILE, "names"], numbered=True
    ).withColumn("empty_undeclared", F.expr("get(names, int(empty_undeclared) - 1)"))
    values = F.struct(
        *(
            value.alias(name)
            for name, value in csv_files.parse_required_columns().items()
        )
    )
    parsed = select_without_inlining(
        lines,
        [SOURCE_FILE, "line_no", "line", "empty_undeclared", *REQUIRED_NAMES],
        values=values,
    )
    is_valid = F.isnull("fault")
    checked = select_without_inlining(
        parsed,
        [SOURCE_FILE, "line_no", "line", "values"],
        fault=_first_validation_error(),
    ).select(
        SOURCE_FILE,
        "line_no",
        "fault.*",
        F.when(~is_valid, F.col("line")).alias("line"),
        *(
            F.when(is_valid, F.col("values")[name]).alias(name)
            for name in REQUIRED_NAMES
        ),
        F.when(is_valid, "clean").otherwise("quarantine").alias("table"),
    )

    output_path = f"{output_root}/{CHECKED_FOLDER}"
    checked.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("table").parquet(output_path)
    written = validated_files.sparkSession.read.schema(checked.schema).parquet(
        filesystem.escape_glob(output_path)
    )
    return CheckedLines(
        written.filter(F.col("table") == "clean").select(
            SOURCE_FILE, "line_no", *REQUIRED_NAMES
        ),
        written.filter(F.col("table") == "quarantine").select(
            SOURCE_FILE, "line_no", "column_name", "reason", "line"
        ),
    )


def _first_validation_error() -> Column:
    def build_error(column_name: Column | str, reason: str) -> Column:
        return F.struct(
            F.lit(column_name).alias("column_name"), F.lit(reason).alias("reason")
        )

    required_errors = (
        F.when(F.isnull(column.name), build_error(column.header, "empty"))
        .when(
            F.col("values")[column.name].isNull(),
            build_error(column.header, "malformed"),
        )
        .when(F.col("values")[column.name] == 0, build_error(column.header, "zero"))
        for column in REQUIRED_COLUMNS
    )
    undeclared_error = F.when(
        F.isnotnull("empty_undeclared"),
        build_error(F.col("empty_undeclared"), "undeclared_empty"),
    )
    return F.coalesce(*required_errors, undeclared_error)
