"""Read CSV files with different column sets and column orders as one table.

The input is a DataFrame of files: either a folder listing with a ``uri`` column or an archive with a ``content``
column. Each line is read whole and parsed using the column positions from its own file's header, so a single scan
handles any number of layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.functions import csv_text
from cellfade.operators.cleaning import clean
from cellfade.operators.columns import (
    select_in_order,
    select_without_inlining,
    parse_column,
)
from cellfade.schema import DECLARED_COLUMNS, REQUIRED_COLUMNS, SOURCE_FILE, ColumnSpec
from cellfade.sources import archives, folders
from cellfade.workspace import materialize

ACCEPTED = "accepted"
REJECTED = ("unreadable", "bad_header")


def _is_archive(files: DataFrame) -> bool:
    return "content" in files.columns


def snapshot_listing(files: DataFrame) -> DataFrame:
    """Materialize a folder listing for repeatable reads. An archive is already persisted and is returned as is."""
    return files if _is_archive(files) else materialize(files)


def with_validation_status(files: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Add each file's column ``names``, its ``status``, and the required names ``missing`` from a bad header.

    Files that don't match ``wanted`` are marked as ignored without being opened. By default, it matches only the CSV
    files at the top level of the folder.
    """
    wanted = csv_text.is_data_file("path") if wanted is None else wanted
    if _is_archive(files):
        with_headers = archives.with_first_line(files)
    else:
        with_headers = files.withColumn(
            "header", folders.first_line(F.when(wanted, F.col("uri")))
        )
    bad_header_sql = "_wanted AND missing != ''"
    status_sql = f"""CASE WHEN NOT _wanted THEN 'ignored' WHEN names IS NULL THEN 'unreadable'
                      WHEN {bad_header_sql} THEN 'bad_header' ELSE '{ACCEPTED}' END"""
    return (
        select_without_inlining(
            with_headers,
            with_headers.columns,
            names=csv_text.parse_header_names("header"),
        )
        .withColumns(
            {
                "_wanted": wanted,
                "missing": F.array_join(csv_text.find_missing_columns("names"), ","),
            }
        )
        .withColumns(
            {
                "status": F.expr(status_sql),
                "missing": F.expr(f"if({bad_header_sql}, missing, NULL)"),
            }
        )
        .drop("header", "_wanted")
    )


def accepted(validated_files: DataFrame) -> DataFrame:
    """Return the files whose header contains each required column exactly once."""
    return validated_files.filter(F.col("status") == ACCEPTED)


def rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that are unreadable or have a bad header, with the rejection reason."""
    return validated_files.filter(F.col("status").isin(*REJECTED)).select(
        "path", "status", "missing", "n_bytes"
    )


def read_data_lines(
    files: DataFrame, keep_columns: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Return one row per non-blank ``line`` after a header, with ``keep_columns`` and, if ``numbered``, ``line_no``."""
    lines = (archives if _is_archive(files) else folders).lines_after_first(
        files, keep_columns, numbered
    )
    return lines.filter(~csv_text.is_blank("line")).withColumn(
        "line", csv_text.strip_trailing_cr("line")
    )


def extract_columns_by_header(
    validated_files: DataFrame,
    keep_columns: Sequence[str],
    columns: Sequence[ColumnSpec] = REQUIRED_COLUMNS,
    numbered: bool = False,
) -> DataFrame:
    """Read the data lines of the accepted files and extract each of ``columns`` as a string by its header name.

    ``empty_undeclared`` is the 1-based position of a line's first empty undeclared column, or 0 if there is none.
    When only the required columns are needed, a line is split into ``cells`` only up to the last of them.
    """
    n_cells_sql = (
        "array_max(_places) + 1" if columns == REQUIRED_COLUMNS else "size(names)"
    )
    layouts = (
        accepted(validated_files)
        .withColumn("_places", csv_text.find_column_positions("names", columns))
        .withColumn("_undeclared", csv_text.flag_undeclared_columns("names"))
        .withColumn(
            "_n_cells", F.expr(f"if(_undeclared IS NULL, {n_cells_sql}, size(names))")
        )
    )
    column_exprs = (
        f"{_cell_text_sql(f'_places[{index}]')} AS {column.name}"
        for index, column in enumerate(columns)
    )
    padded_cells = F.concat(
        "cells", F.array_repeat(F.lit(""), F.col("_n_cells") - F.size("cells"))
    ).alias("cell")
    first_empty_position = F.array_position(
        F.arrays_zip(padded_cells, "_undeclared"),
        F.expr("('' AS cell, true AS _undeclared)"),
    )
    return (
        read_data_lines(
            layouts, [*keep_columns, "_places", "_undeclared", "_n_cells"], numbered
        )
        .withColumn("cells", csv_text.split_cells("line", "_n_cells"))
        .withColumn(
            "empty_undeclared",
            F.when(F.isnull("_undeclared"), 0).otherwise(first_empty_position),
        )
        .selectExpr("* EXCEPT (_places, _undeclared, _n_cells)", *column_exprs)
    )


def _cell_text_sql(position: str) -> str:
    """Build the SQL expression for the cell at ``position``; null if the cell is empty or the line is too short."""
    return f"if(get(cells, {position}) = '', NULL, get(cells, {position}))"


def parse_required_columns() -> dict[str, Column]:
    """Return expressions that parse the six required columns from strings into their declared types."""
    return {
        column.name: parse_column(column.name, column.data_type)
        for column in REQUIRED_COLUMNS
    }


def read_raw_rows(validated_files: DataFrame) -> DataFrame:
    """Read every data line of the accepted files with all columns as strings. The input must have ``source_file``.

    ``extra`` maps the names of columns outside the declared schema to their raw values.
    """
    layouts = validated_files.withColumn("_extra", csv_text.find_extra_columns("names"))
    return extract_columns_by_header(
        layouts, [SOURCE_FILE, "_extra"], DECLARED_COLUMNS
    ).selectExpr(
        SOURCE_FILE,
        *(column.name for column in DECLARED_COLUMNS),
        f"map_from_arrays(_extra.key, transform(_extra.place, place -> {_cell_text_sql('place')})) AS extra",
        "empty_undeclared > 0 AS undeclared_empty",
    )


def with_types(raw_rows: DataFrame) -> DataFrame:
    """Parse the six required columns into their types, keeping only them, ``source_file`` and ``undeclared_empty``."""
    return select_without_inlining(
        raw_rows,
        [SOURCE_FILE],
        **parse_required_columns(),
        undeclared_empty=F.col("undeclared_empty"),
    )


def read_typed_rows(validated_files: DataFrame) -> DataFrame:
    """Read the required columns of the accepted files as typed values; null where a cell is not a decimal number."""
    lines = extract_columns_by_header(
        validated_files.withColumn(SOURCE_FILE, csv_text.base_name("path")),
        [SOURCE_FILE],
    )
    return with_types(
        lines.withColumn("undeclared_empty", F.col("empty_undeclared") > 0)
    )


def filter_valid_rows(typed_rows: DataFrame) -> DataFrame:
    """Keep the typed rows that are valid for analysis. An empty undeclared column counts as a missing value."""
    return clean(typed_rows.filter("NOT undeclared_empty").drop("undeclared_empty"))


def materialize_valid_rows(typed_rows: DataFrame) -> DataFrame:
    """Materialize the required columns of the valid rows so that the analysis can read them repeatedly."""
    return materialize(select_in_order(filter_valid_rows(typed_rows)))
