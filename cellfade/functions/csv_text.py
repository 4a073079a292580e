"""Expressions for parsing CSV lines, cells and headers when the schema varies by row. Arguments are column names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellfade.schema import DECLARED_COLUMNS, REQUIRED_COLUMNS, ColumnSpec

# Matches a leading byte order mark or the trailing carriage return of a CRLF.
_BOM_OR_TRAILING_CR_PATTERN = r"\A\x{FEFF}|\r\z"
# Matches a cell and its trailing comma. An unclosed quote extends to the end of the line.
_CELL_AND_COMMA_PATTERN = r'\G((?:[^,"]++|"[^"]*+"?+)*+),'
# Matches a quoted cell after the delimiters have been replaced with newlines.
_QUOTED_CELL_PATTERN = r'(?dm)^"(.*)"$'


def base_name(path_col: str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path_col, "/", -1)


def is_csv(path_col: str) -> Column:
    """Check whether a path ends in ``.csv`` (case-sensitive)."""
    return F.col(path_col).endswith(".csv")


def is_data_file(path_col: str) -> Column:
    """Check whether a path relative to the data folder is an analysis input, i.e. a top-level CSV file."""
    return is_csv(path_col) & ~F.col(path_col).contains("/")


def strip_trailing_cr(line_col: str) -> Column:
    """Strip the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.expr(
        rf"if(endswith({line_col}, '\r'), string(substr(binary({line_col}), 1, octet_length({line_col}) - 1)), {line_col})"
    )


def is_blank(line_col: str) -> Column:
    """Check whether a line has only spaces and control characters. Spark's CSV source skips the same lines."""
    return (F.ascii(line_col) <= ord(" ")) & ~F.col(line_col).rlike(r"[^\x00-\x20]")


def has_balanced_quotes(line_col: str) -> Column:
    """Check whether a line contains an even number of double quotes."""
    return F.regexp_count(line_col, F.lit('"')) % 2 == 0


def split_cells(line_col: str, n_cells_col: str | None = None) -> Column:
    """Split a line into unquoted cells. Anything after the first ``n_cells_col`` cells remains a single element."""
    return F.expr(
        _split_cells_sql(line_col, f"{n_cells_col} + 1" if n_cells_col else "-1")
    )


def parse_header_names(header_col: str) -> Column:
    """Parse the column names from a header line. Empty names default to ``_c<position>``."""
    cells_sql = _split_cells_sql(
        f"regexp_replace({header_col}, r'{_BOM_OR_TRAILING_CR_PATTERN}', '')",
        limit="-1",
    )
    return F.expr(
        f"transform({cells_sql}, (name, place) -> if(name = '', '_c' || place, name))"
    )


def find_column_positions(names_col: str, columns: Sequence[ColumnSpec]) -> Column:
    """Return the zero-based index of each column's first occurrence in the header, or -1 if it is absent."""
    return F.expr(
        f"transform({_header_array_sql(columns)}, name -> int(array_position({names_col}, name)) - 1)"
    )


def find_missing_columns(names_col: str) -> Column:
    """Return the required column names that are missing or duplicated in the header, in canonical order."""
    return F.expr(
        f"filter({_header_array_sql(REQUIRED_COLUMNS)}, name -> size(array_remove({names_col}, name)) != size({names_col}) - 1)"
    )


def flag_undeclared_columns(names_col: str) -> Column:
    """Return a boolean array flagging undeclared header names, or null if all are declared."""
    flags_sql = f"transform({names_col}, name -> NOT array_contains({_header_array_sql(DECLARED_COLUMNS)}, name))"
    return F.expr(f"if(array_contains({flags_sql}, true), {flags_sql}, NULL)")


def find_extra_columns(names_col: str) -> Column:
    """Return a unique ``key`` and the index (``place``) of each column that is undeclared or duplicates a declared one.

    The key is the column name, or ``name#place`` if the name has already occurred or contains ``#``.
    """
    is_first = f"array_position({names_col}, name) = place + 1"
    key_sql = f"if({is_first} AND NOT contains(name, '#'), name, name || '#' || place)"
    is_schema_column = (
        f"{is_first} AND array_contains({_header_array_sql(DECLARED_COLUMNS)}, name)"
    )
    extra_column_sql = (
        f"if({is_schema_column}, NULL, struct({key_sql} AS key, place AS place))"
    )
    return F.expr(
        f"array_compact(transform({names_col}, (name, place) -> {extra_column_sql}))"
    )


def _split_cells_sql(line_sql: str, limit: str) -> str:
    """Build the SQL to split a line. It runs on every line, so it avoids lambdas, which disable whole-stage codegen."""
    delimited_sql = rf"regexp_replace({line_sql}, r'{_CELL_AND_COMMA_PATTERN}', '$1\n')"
    unquoted_sql = f"""replace(regexp_replace({delimited_sql}, r'{_QUOTED_CELL_PATTERN}', '$1'), '""', '"')"""
    return rf"""if(contains({line_sql}, '"'), split({unquoted_sql}, '\n', {limit}), split({line_sql}, ',', {limit}))"""


def _header_array_sql(columns: Sequence[ColumnSpec]) -> str:
    return f"array({', '.join(repr(column.header) for column in columns)})"
