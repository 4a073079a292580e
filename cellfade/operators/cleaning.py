"""Data quality filters for readings and rates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.schema import CHARGE, ENERGY, REQUIRED_NAMES, TIME, UNIT

# Zero is never a valid value of these columns, whereas 0 degrees and an m_vs of 0 can be.
NONZERO_COLUMNS = (CHARGE, UNIT, TIME, ENERGY)


def _all_of(conditions: Iterable[str]) -> Column:
    return F.expr(" AND ".join(conditions) or "true")


def is_complete(df: DataFrame, columns: Sequence[str] = REQUIRED_NAMES) -> Column:
    """Check that none of the columns is null or NaN."""
    float_cols = [
        name
        for name, data_type in df.dtypes
        if name in columns and data_type in ("float", "double")
    ]
    return _all_of(
        [f"`{name}` IS NOT NULL" for name in columns]
        + [f"NOT isnan(`{name}`)" for name in float_cols]
    )


def is_nonzero(columns: Sequence[str] = REQUIRED_NAMES) -> Column:
    """Check that none of the columns is zero, which loggers write as a placeholder for a missing value."""
    return _all_of(f"`{name}` != 0" for name in columns)


def is_clean(df: DataFrame) -> Column:
    """Check that all six required values are present and nonzero. The result is never null."""
    return is_complete(df) & is_nonzero()


def drop_nulls(df: DataFrame, columns: Sequence[str] = REQUIRED_NAMES) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns."""
    return df.filter(is_complete(df, columns))


def drop_zeros(df: DataFrame, columns: Sequence[str] = REQUIRED_NAMES) -> DataFrame:
    """Drop rows with a zero or null in any of the columns. Negative values are kept."""
    return df.filter(is_nonzero(columns))


def clean(readings: DataFrame, nonzero: Sequence[str] = REQUIRED_NAMES) -> DataFrame:
    """Keep readings with all required values and no zero in ``nonzero``. Other columns and duplicates are preserved."""
    return drop_zeros(drop_nulls(readings), nonzero)


def drop_zero_or_null_rates(rate_table: DataFrame) -> DataFrame:
    """Drop rows with a zero or null velocity: first readings, timestamp ties and unchanged capacities."""
    return rate_table.filter("velocity != 0")
