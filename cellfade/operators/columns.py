"""Normalize tables with differing schemas to the six analysed columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from cellfade.functions.numbers import decimal_value, truncated_value
from cellfade.schema import OPTIONAL_COLUMNS, READING_SCHEMA, REQUIRED_NAMES

_TEXT_PARSERS = {DoubleType(): decimal_value, LongType(): truncated_value}


def drop_optional_columns(frame: DataFrame) -> DataFrame:
    """Drop any of the fourteen optional columns that are present, under either their table or header names."""
    return frame.drop(
        *{name for column in OPTIONAL_COLUMNS for name in (column.name, column.header)}
    )


def select_in_order(
    frame: DataFrame, names: Sequence[str] = REQUIRED_NAMES
) -> DataFrame:
    """Select the named columns in the given order."""
    return frame.select(*names)


def parse_column(name: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. Malformed values become null."""
    parser = _TEXT_PARSERS.get(data_type)
    return parser(name) if parser else F.col(name).try_cast(data_type)


def cast_to_schema(frame: DataFrame, schema: StructType = READING_SCHEMA) -> DataFrame:
    """Cast the schema's columns to their declared types and place them after any other columns.

    Malformed values become null, and fractional values in integer columns are truncated.
    """
    source_types = {field.name.lower(): field.dataType for field in frame.schema}

    def convert(name: str, data_type: DataType) -> Column:
        is_string = source_types.get(name.lower()) == StringType()
        return (
            parse_column(name, data_type)
            if is_string
            else F.col(name).try_cast(data_type)
        )

    extra_cols = [f"`{name}`" for name in frame.drop(*schema.names).columns]
    return select_without_inlining(
        frame,
        extra_cols,
        **{field.name: convert(field.name, field.dataType) for field in schema},
    )


def conform_to_schema(
    frame: DataFrame, schema: StructType = READING_SCHEMA
) -> DataFrame:
    """Enforce a schema by column name, failing on a missing column or an incompatible type."""
    present = {name.lower() for name in frame.columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    return frame.to(schema)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union the DataFrames, keeping duplicates. Columns are matched by name, so their order doesn't matter."""
    return reduce(DataFrame.unionByName, frames)


def select_without_inlining(
    frame: DataFrame, passthrough_cols: Sequence[str], **columns: Column
) -> DataFrame:
    """Select expensive expressions so that downstream filters and projections reuse rather than recompute them.

    Predicate pushdown inlines an ordinary projection's expressions into every filter pushed past it, but predicates
    on a generator's output are not pushed down. A generator of all columns is also compiled as a separate method,
    which keeps the surrounding generated code below the JVM's JIT size limit.
    """
    row = F.struct(
        *passthrough_cols, *(expr.alias(name) for name, expr in columns.items())
    )
    return frame.select(F.inline(F.array(row)))
