"""Compute each battery's capacity loss rate from cleaned readings.

A unit's readings are ordered by time, energy, charge, temperature and m_vs, across files. A reading's ``velocity`` is
its predecessor's capacity minus its own, per second elapsed. Positive means that capacity was lost.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.functions.battery import capacity, loss_rate, temperature_band
from cellfade.operators.cleaning import clean, drop_zero_or_null_rates
from cellfade.operators.ranking import RANGE, with_range_id
from cellfade.operators.series import (
    SeriesSize,
    transform_by_series_size,
    with_lag_columns,
)
from cellfade.schema import (
    CHARGE,
    DAY,
    ENERGY,
    M_VS,
    REQUIRED_NAMES,
    TEMPERATURE,
    TIEBREAK_COLUMNS,
    TIME,
    UNIT,
)
from cellfade.settings import MAX_GROUP_ROWS

MinOrMax = Literal["min", "max"]

PREV_TIME = "prev_rpttimestamp"
PREV_CAPACITY = "prev_capacity"

_LAG_COLUMNS = {PREV_TIME: TIME, PREV_CAPACITY: "capacity"}
_READING_ORDER = (TIME, *TIEBREAK_COLUMNS)


def with_capacity(readings: DataFrame) -> DataFrame:
    """Add ``capacity``, in Wh per percentage point of charge."""
    return readings.withColumn("capacity", capacity())


def with_velocity(lagged: DataFrame) -> DataFrame:
    """Add ``velocity`` from the lag columns: 0 for a unit's first reading, null where timestamps are equal."""
    rate = loss_rate(PREV_TIME, PREV_CAPACITY, TIME, "capacity")
    return lagged.withColumn(
        "velocity", F.when(F.isnull(PREV_TIME), 0.0).otherwise(rate)
    )


def compute_intervals(
    readings: DataFrame,
    extra_columns: Mapping[str, MinOrMax] | None = None,
    nonzero: Sequence[str] = REQUIRED_NAMES,
) -> DataFrame:
    """Return the first clean reading per unit and timestamp, with the previous time and capacity, and its velocity.

    Of the readings that share a timestamp, only the first can have a rate. ``extra_columns`` maps additional columns
    to keep to the aggregate (min or max) that resolves conflicts between duplicates of that reading.
    """
    return transform_by_series_size(
        readings,
        lambda df, size: compute_intervals_from_clean(
            clean(df, nonzero), size, extra_columns
        ),
    )


def compute_intervals_from_clean(
    cleaned: DataFrame,
    size: SeriesSize,
    extra_columns: Mapping[str, MinOrMax] | None = None,
) -> DataFrame:
    """Like ``compute_intervals``, for cleaned readings with a day column and a known series size."""
    extra_columns = extra_columns or {}
    if size is SeriesSize.CROWDED:
        return with_velocity(_lag_by_timestamp(cleaned, extra_columns))
    readings = with_capacity(cleaned.select(DAY, *REQUIRED_NAMES, *extra_columns))
    duplicates_window = f"PARTITION BY {', '.join(size.piece)} ORDER BY {', '.join(_READING_ORDER)} RANGE CURRENT ROW"
    resolved = readings.withColumns(
        {
            name: F.expr(f"{agg_func}({name}) OVER ({duplicates_window})")
            for name, agg_func in extra_columns.items()
        }
    )
    return with_velocity(
        with_lag_columns(resolved, size, _LAG_COLUMNS, _READING_ORDER).filter(
            f"NOT {PREV_TIME} <=> {TIME}"
        )
    )


def rated(
    readings: DataFrame,
    extra_columns: Mapping[str, MinOrMax] | None = None,
    nonzero: Sequence[str] = REQUIRED_NAMES,
) -> DataFrame:
    """Return the readings that have a nonzero rate.

    First readings, timestamp ties and readings with unchanged capacity are dropped, but still act as predecessors.
    """
    return drop_zero_or_null_rates(compute_intervals(readings, extra_columns, nonzero))


def banded_rates(readings: DataFrame) -> DataFrame:
    """Return every rate with its unit, time and five-degree temperature ``band``."""
    return rated(readings).select(
        UNIT, TIME, temperature_band().alias("band"), "velocity"
    )


def with_predecessor(readings: DataFrame) -> DataFrame:
    """Return every clean reading, including duplicates, with its capacity and the previous time and capacity."""
    return transform_by_series_size(
        readings, lambda df, size: _lag_readings(clean(df), size)
    )


def build_rate_table(readings: DataFrame) -> DataFrame:
    """Return every clean reading with its capacity, the previous time and capacity, and its velocity."""
    return with_velocity(with_predecessor(readings))


def _lag_by_timestamp(
    cleaned: DataFrame, extra_columns: Mapping[str, MinOrMax]
) -> DataFrame:
    """Aggregate to one row per unit and timestamp, then add the lag columns.

    Only a timestamp's first and last readings matter, so duplicates and readings from stuck clocks are pre-aggregated
    before the shuffle.
    """
    reversed_order = (
        F.bitwise_not(ENERGY),
        -F.col(CHARGE),
        -F.col(TEMPERATURE),
        -F.col(M_VS),
    )

    def first_reading_value(name: str, agg_func: MinOrMax) -> Column:
        first = (
            F.min(F.struct(*TIEBREAK_COLUMNS, name))
            if agg_func == "min"
            else F.max(F.struct(*reversed_order, name))
        )
        return first[name].alias(name)

    per_timestamp = (
        cleaned.groupBy(DAY, UNIT, TIME)
        .agg(
            F.min(F.struct(*TIEBREAK_COLUMNS)).alias("first"),
            capacity(F.max(F.struct(ENERGY, CHARGE))).alias("_closing"),
            *(
                first_reading_value(name, agg_func)
                for name, agg_func in extra_columns.items()
            ),
        )
        .select(
            DAY,
            UNIT,
            TIME,
            "first.*",
            capacity("first").alias("capacity"),
            "_closing",
            *extra_columns,
        )
    )
    return with_lag_columns(
        per_timestamp, SeriesSize.CROWDED, {PREV_TIME: TIME, PREV_CAPACITY: "_closing"}
    ).drop("_closing")


def _lag_readings(cleaned: DataFrame, size: SeriesSize) -> DataFrame:
    readings = with_capacity(cleaned.select(DAY, *REQUIRED_NAMES))
    if size is SeriesSize.CROWDED:
        return _lag_readings_by_range(readings.drop(DAY))
    return with_lag_columns(readings, size, _LAG_COLUMNS, _READING_ORDER)


def _lag_readings_by_range(readings: DataFrame) -> DataFrame:
    """Deduplicate the readings, add lag columns over ranges split by row count, then restore duplicates in chunks.

    A duplicate's predecessor is an identical reading, so its lag columns take its own values.
    """
    chunk_size = MAX_GROUP_ROWS.of(readings.sparkSession)
    distinct = with_range_id(
        readings.groupBy(readings.columns).count(), [UNIT, *_READING_ORDER]
    )
    first_occurrences = with_lag_columns(
        distinct.drop("count"), SeriesSize.LONG, _LAG_COLUMNS, _READING_ORDER, RANGE
    )
    duplicates = (
        distinct.filter(F.col("count") > 1)
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(2).cast("long"), "count", F.lit(chunk_size))),
        )
        .repartition(
            readings.sparkSession.sparkContext.defaultParallelism,
            *REQUIRED_NAMES,
            "_start",
        )
        .withColumn(
            "_copy",
            F.explode(
                F.sequence("_start", F.least("count", F.col("_start") + chunk_size - 1))
            ),
        )
        .select(
            *readings.columns,
            *(F.col(source).alias(name) for name, source in _LAG_COLUMNS.items()),
        )
    )
    return first_occurrences.drop(RANGE).unionByName(duplicates)
