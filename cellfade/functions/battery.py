"""Battery formulas and standard bucketing expressions for readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellfade.functions.numbers import (
    as_column,
    band,
    decimal_value,
    difference,
    floor_div,
)
from cellfade.schema import CHARGE, ENERGY, TEMPERATURE, TIME

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
WEEK_SECONDS = 604_800
BAND_DEGREES = 5


def capacity(reading: Column | str | None = None) -> Column:
    """Compute available energy per percentage point of charge, from the row or from a ``reading`` struct if given."""
    if reading is None:
        return F.try_divide(ENERGY, CHARGE)
    return F.try_divide(as_column(reading)[ENERGY], as_column(reading)[CHARGE])


def loss_rate(
    start_time: Column | str,
    start_capacity: Column | str,
    end_time: Column | str,
    end_capacity: Column | str,
) -> Column:
    """Compute capacity loss per second between two readings: negative for a gain, null if no time elapsed."""
    return F.try_divide(
        as_column(start_capacity) - as_column(end_capacity),
        difference(end_time, start_time),
    )


def epoch_day(time_col: Column | str = TIME) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return floor_div(time_col, DAY_SECONDS)


def epoch_week(time_col: Column | str = TIME) -> Column:
    """Return the number of whole weeks since the Unix epoch."""
    return floor_div(time_col, WEEK_SECONDS)


def temperature_band() -> Column:
    """Bucket the ambient temperature into five-degree bands."""
    return band(TEMPERATURE, BAND_DEGREES)


def normalized_fleet_name() -> Column:
    """Trim and lowercase the fleet operator name, replacing null with an empty string."""
    return F.lower(F.trim(F.coalesce("fleet", F.lit(""))))


def parse_odometer() -> Column:
    """Parse the odometer value in metres, returning null unless it is a positive number."""
    metres = decimal_value("odometer_distance_m")
    return F.when(metres > 0, metres)
