"""Read all analysis output under a result root into one long-format table of named fields.

Analyses write either CSV files with a header, or text files with lines like ``Row(fleet='North', count=3)``. Schemas
differ between directories, so each field of a line becomes a row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.functions import csv_text
from cellfade.operators.columns import select_without_inlining
from cellfade.sources import filesystem, folders
from cellfade.workspace import materialize

# Matches a name=value field in a text line. The value is either single-quoted or contains no quotes or commas.
_FIELD_PATTERN = r"([^,=]++)=('[^']*+'|[^',]*+)"
_NEXT_FIELD_PATTERN = rf"\G{_FIELD_PATTERN}, "


def fetch_fields(spark: SparkSession, result_root: str) -> DataFrame:
    """Return ``path``, ``line_no``, ``position``, ``name`` and ``value`` per field of every file, including hidden ones.

    Values are unquoted strings; empty cells and a bare ``None`` become null. A malformed line (truncated or with extra
    text) is kept whole as the value at position 0. Only headers and empty lines produce no rows.
    """
    files = folders.list_tree(
        spark, filesystem.require_exists(spark, result_root, "result root")
    ).filter("n_bytes > 0")
    first_line = F.regexp_replace(
        folders.first_line(F.col("uri")), r"\A\x{FEFF}|\r\z", ""
    )
    header_names = F.when(csv_text.is_csv("path"), csv_text.split_cells("first_line"))
    files = materialize(
        select_without_inlining(files, files.columns, first_line=first_line).withColumn(
            "names", header_names
        )
    )

    remaining_lines = folders.lines_after_first(files, ["path", "names"], numbered=True)
    first_lines = files.filter(F.isnull("names")).selectExpr(
        "path", "names", "1L AS line_no", "first_line AS line"
    )
    lines = first_lines.union(
        remaining_lines.withColumn("line", csv_text.strip_trailing_cr("line"))
    ).filter("line != ''")
    fields = F.when(F.isnull("names"), _text_fields()).otherwise(_csv_fields())
    return lines.select("path", "line_no", "line", F.posexplode_outer(fields)).select(
        "path",
        "line_no",
        F.coalesce(F.col("pos") + 1, F.lit(0)).alias("position"),
        "col.name",
        F.when(F.isnull("pos"), F.col("line"))
        .otherwise(F.col("col.value"))
        .alias("value"),
    )


def _field(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def _csv_fields() -> Column:
    """Parse a CSV line into fields. Null if its quotes are unbalanced or its cell count differs from the header's."""
    cells = csv_text.split_cells("line")
    is_valid = csv_text.has_balanced_quotes("line") & (F.size(cells) == F.size("names"))
    return F.when(
        is_valid,
        F.zip_with(
            "names", cells, lambda name, cell: _field(name, F.when(cell != "", cell))
        ),
    )


def _text_fields() -> Column:
    """Parse a ``Row(...)`` line into fields. Null unless everything inside the parentheses parses as fields."""
    row_body = F.concat(
        F.regexp_extract("line", r"(?s)\ARow\((.*)\)\z", 1), F.lit(", ")
    )
    names, values = (
        F.regexp_extract_all(row_body, F.lit(_NEXT_FIELD_PATTERN), group)
        for group in (1, 2)
    )

    def parse_field(name: Column, value: Column) -> Column:
        return _field(name, F.when(value != "None", F.replace(value, F.lit("'"))))

    return F.when(
        F.regexp_replace(row_body, _NEXT_FIELD_PATTERN, "") == "",
        F.zip_with(names, values, parse_field),
    )
