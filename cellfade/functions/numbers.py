"""Numeric parsing for dirty text, and precision-preserving arithmetic that never raises in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numbers with optional space padding. The common fixed-point form has no exponent and always fits a double.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_FIXED_POINT_PATTERN = r"\A *+[+-]?+[0-9]{1,300}+(?:\.[0-9]*+)?+ *+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_MAX_LONG_DIGITS = 19
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def is_decimal(text: str) -> Column:
    """Check whether a string column is a decimal number. Unlike a cast, this rejects ``NaN``, ``inf`` and ``1d``."""
    return F.col(text).rlike(_DECIMAL_PATTERN)


def parse_strict_integer(text: str) -> Column:
    """Parse a string column of optionally signed digits as a bigint, returning null for other input or on overflow."""
    return F.expr(
        f"if(`{text}` RLIKE r'{_INTEGER_PATTERN}', try_cast(`{text}` AS BIGINT), NULL)"
    )


def decimal_value(text: str) -> Column:
    """Parse a decimal string column as a double, returning null for invalid input or on overflow."""
    cast_sql = f"try_cast(`{text}` AS DOUBLE)"
    return F.expr(
        f"""CASE WHEN `{text}` RLIKE r'{_FIXED_POINT_PATTERN}' THEN {cast_sql}
                 WHEN `{text}` RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_sql}) < double('inf') THEN {cast_sql} END"""
    )


def truncated_value(text: str) -> Column:
    """Parse a decimal string column as a bigint truncated toward zero, returning null for invalid input or on overflow.

    Exponents shift the decimal point in the string, since a double loses precision on long IDs and a decimal rounds up.
    """
    signed_digits = f"regexp_replace(`{text}`, '[eE].*|[ .]', '')"
    exponent = f"coalesce(try_cast(regexp_extract(`{text}`, '[eE](.*)') AS DOUBLE), 0)"
    point_position = f"length(regexp_extract(`{text}`, ' *([+-]?[0-9]*)')) + {exponent}"
    integer_part = f"rpad({signed_digits}, int(greatest(0, least({point_position}, length(`{text}`) + {_MAX_LONG_DIGITS}))), '0')"
    return F.expr(
        f"""CASE WHEN `{text}` RLIKE r'{_FIXED_POINT_PATTERN}' THEN substring_index(`{text}`, '.', 1)
                 WHEN `{text}` RLIKE r'{_DECIMAL_PATTERN}' THEN regexp_replace({integer_part}, '^[+-]?$', '0') END"""
    ).try_cast("long")


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor. The result is exact over the full bigint range."""
    value, divisor = as_column(value), F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("long")


def floor_double(value: Column) -> Column:
    """Return the floor as a double. Spark's ``floor`` returns a bigint, which saturates on large fault codes."""
    return F.when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(value).cast("double")
    ).otherwise(value)


def band(value: Column | str, width: float) -> Column:
    """Return the lower bound of the value's bucket of size ``width``. For example, -0.5 is in the bucket below zero."""
    return floor_double(as_column(value) / width) * width


def difference(left: Column | str, right: Column | str) -> Column:
    """Compute ``left - right`` for two bigints as a double, even if the result overflows 64 bits."""
    left, right = as_column(left), as_column(right)
    return F.coalesce(
        F.try_subtract(left, right).cast("double"), left.cast("double") - right
    )


def array_median(values: Column | str) -> Column:
    """Return the median of an array, or null if it is empty. For an even length, average the two middle values."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1)) / 2
        + F.get(sorted_values, F.shiftright(size, 1)) / 2
    )
