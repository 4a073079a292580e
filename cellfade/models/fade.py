"""Models of each battery's daily capacity: trends, level shifts, remaining life and forecasts.

A unit's daily series has at most one entry per day regardless of reporting frequency, so iterative fits can take it
as one array. Spark builds and distributes those arrays; each task fits a whole batch of units at once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cellfade.analysis.capacity import compute_daily_capacity
from cellfade.functions.numbers import array_median
from cellfade.operators.cleaning import clean
from cellfade.operators.ranking import exact_medians
from cellfade.schema import DAY, TEMPERATURE, UNIT

MIN_DAYS = 5
# Days whose residual exceeds this fraction of the unit's median capacity are downweighted.
HUBER_TOLERANCE = 0.01
IRLS_ITERATIONS = 20
MIN_SEGMENT_DAYS = 3
MIN_LEVEL_SHIFT = 0.05
ZERO_CELSIUS_IN_KELVIN = 273.15

_LINE_FIT_SCHEMA = StructType(
    [
        StructField("slope_per_day", DoubleType()),
        StructField("start_capacity", DoubleType()),
    ]
)


def _build_daily_series(readings: DataFrame) -> DataFrame:
    days = F.sort_array(F.collect_list(F.struct(DAY, "capacity")))
    return (
        compute_daily_capacity(readings)
        .groupBy(UNIT)
        .agg(days.alias("days"), F.count("*").alias("n_days"))
    )


@F.arrow_udf(_LINE_FIT_SCHEMA)
def _fit_huber_lines(series: pa.Array, tolerances: pa.Array) -> pa.Array:
    """Fit a Huber regression to each series by iteratively reweighted least squares, vectorized over the batch."""
    unit_idx = series.value_parent_indices().to_numpy()
    day, capacity = (field.to_numpy() for field in series.flatten().flatten())
    age = (day - day[np.searchsorted(unit_idx, unit_idx)]).astype(float)
    tolerance = tolerances.to_numpy(zero_copy_only=False)[unit_idx]

    def sum_by_unit(values: np.ndarray) -> np.ndarray:
        return np.bincount(unit_idx, values, len(series))

    w = np.ones(len(unit_idx))
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(1 + IRLS_ITERATIONS):
            mean_age, mean_capacity = sum_by_unit(w * age) / sum_by_unit(
                w
            ), sum_by_unit(w * capacity) / sum_by_unit(w)
            dx, dy = age - mean_age[unit_idx], capacity - mean_capacity[unit_idx]
            slope = sum_by_unit(w * dx * dy) / sum_by_unit(w * dx * dx)
            residual = np.abs(dy - slope[unit_idx] * dx)
            w = np.where(residual <= tolerance, 1.0, tolerance / residual)
    return pa.StructArray.from_arrays(
        [slope, mean_capacity - slope * mean_age], _LINE_FIT_SCHEMA.names
    )


def fit_robust_trends(readings: DataFrame) -> DataFrame:
    """Fit a linear trend to each unit's daily capacity, downweighting outliers caused by gauge faults."""
    return (
        _build_daily_series(readings)
        .withColumn("typical", array_median("days.capacity"))
        .filter((F.col("n_days") >= MIN_DAYS) & (F.col("typical") > 0))
        .withColumn(
            "line", _fit_huber_lines("days", HUBER_TOLERANCE * F.col("typical"))
        )
        .select(UNIT, "n_days", "line.*")
    )


def backtest_forecast(
    readings: DataFrame,
    held_out_days: int = 2,
    lookback_days: int = 12,
    horizon_days: int = 180,
) -> DataFrame:
    """Forecast each unit's last ``held_out_days`` from its earlier days, with their mean as a baseline.

    The forecast extrapolates a robust trend fitted to the ``lookback_days`` before the holdout, so it adapts to a new
    battery or a faster fade. It is constant after ``horizon_days``, as a faulty clock can put a day centuries ahead.
    """
    n_train = (F.col("n_days") - held_out_days).cast("int")
    first_day = F.array_min(f"recent.{DAY}")
    last_day = F.array_max(f"recent.{DAY}")
    age = F.least(F.col(DAY), last_day + horizon_days) - first_day
    predicted = F.nanvl(
        F.col("line.start_capacity") + F.col("line.slope_per_day") * age, "typical"
    )
    return (
        _build_daily_series(readings)
        .filter(n_train >= 4)
        .withColumn("known", F.slice("days", 1, n_train))
        .withColumn(
            "recent",
            F.slice("known", -F.least(n_train, F.lit(lookback_days)), lookback_days),
        )
        .withColumn("typical", array_median("recent.capacity"))
        .withColumn(
            "line", _fit_huber_lines("recent", HUBER_TOLERANCE * F.abs("typical"))
        )
        .withColumn(
            "baseline",
            F.aggregate("known.capacity", F.lit(0.0), lambda acc, x: acc + x) / n_train,
        )
        .select(
            UNIT,
            "recent",
            "typical",
            "line",
            "baseline",
            F.inline(F.slice("days", -held_out_days, held_out_days)),
        )
        .select(
            UNIT,
            DAY,
            F.col("capacity").alias("actual"),
            "baseline",
            predicted.alias("predicted"),
        )
    )


def _find_change_point(capacity: np.ndarray) -> int | None:
    """Return the split index that minimizes the squared error, or None without a large enough level shift there."""
    n_left = np.arange(MIN_SEGMENT_DAYS, len(capacity) - MIN_SEGMENT_DAYS + 1)
    if not n_left.size or not np.isfinite(capacity).all():
        return None
    cusum = np.cumsum(capacity - capacity.mean())[n_left - 1]
    shift = cusum * len(capacity) / (n_left * (len(capacity) - n_left))
    gain = cusum * shift
    best_idx = np.isclose(gain, gain.max(), rtol=1e-12, atol=0).argmax()
    return (
        n_left[best_idx]
        if abs(shift[best_idx]) > MIN_LEVEL_SHIFT * abs(capacity.mean())
        else None
    )


@F.arrow_udf(ArrayType(LongType()))
def _find_segment_starts(series: pa.Array) -> pa.Array:
    """Run binary segmentation on each series and return the start index of each day's segment."""

    def assign_segments(capacity: np.ndarray) -> np.ndarray:
        segment_starts = np.zeros(len(capacity), dtype=np.int64)
        pending = [(0, len(capacity))]
        while pending:
            start, end = pending.pop()
            if split := _find_change_point(capacity[start:end]):
                segment_starts[start + split : end] = start + split
                pending += [(start, start + split), (start + split, end)]
        return segment_starts

    return pa.array(
        [assign_segments(unit_series.values.to_numpy()) for unit_series in series],
        pa.list_(pa.int64()),
    )


def segment_by_capacity_level(readings: DataFrame) -> DataFrame:
    """Segment each unit's history at capacity change points, such as a battery replacement or the onset of fade."""
    return (
        _build_daily_series(readings)
        .withColumn("segment", _find_segment_starts("days.capacity"))
        .select(UNIT, F.inline(F.arrays_zip("days", "segment")))
        .select(UNIT, "segment", "days.*")
        .groupBy(UNIT, "segment")
        .agg(
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.count("*").alias("n_days"),
            F.avg("capacity").alias("mean_capacity"),
        )
        .drop("segment")
    )


def fit_fade_lines(readings: DataFrame) -> DataFrame:
    """Fit an ordinary least-squares regression of daily capacity on day for each unit."""
    slope = F.regr_slope("capacity", DAY)
    return (
        compute_daily_capacity(readings)
        .groupBy(UNIT)
        .agg(
            F.count("*").alias("n_days"),
            slope.alias("slope_per_day"),
            (F.avg("capacity") + slope * (F.min(DAY) - F.avg(DAY))).alias(
                "start_capacity"
            ),
            F.avg("capacity").alias("mean_capacity"),
            (F.max(DAY) - F.min(DAY)).alias("span_days"),
        )
        .filter(F.col("n_days") >= MIN_DAYS)
    )


def days_left(readings: DataFrame, end_of_life: float = 0.8) -> DataFrame:
    """Estimate the days from each unit's last day until its trend reaches ``end_of_life`` times its starting capacity.

    The estimate is null unless the trend declines from a positive starting capacity.
    """
    start = F.col("start_capacity")
    slope = F.col("slope_per_day")
    remaining = F.when(
        (slope < 0) & (start > 0),
        (end_of_life - 1) * start / slope - F.col("span_days"),
    )
    return fit_fade_lines(readings).select(
        UNIT, "n_days", slope, start, remaining.alias("days_left")
    )


def fit_arrhenius_law(readings: DataFrame) -> DataFrame:
    """Fit ``ln(fade) = intercept + slope / T`` across the units with declining capacity.

    ``factor_10c`` is the ratio of the fade rate at 30 degrees Celsius to that at 20.
    """
    median_temperatures = exact_medians(
        clean(readings), [UNIT], {"celsius": TEMPERATURE}, superset=readings
    )
    units = (
        fit_fade_lines(readings)
        .join(median_temperatures, UNIT)
        .withColumn("kelvin", F.col("celsius") + ZERO_CELSIUS_IN_KELVIN)
        .filter("mean_capacity > 0 AND slope_per_day < 0 AND kelvin > 0")
        .selectExpr(
            "ln(-slope_per_day / mean_capacity) AS log_fade", "1 / kelvin AS coldness"
        )
    )
    inverse_temp_delta = 1 / (ZERO_CELSIUS_IN_KELVIN + 30) - 1 / (
        ZERO_CELSIUS_IN_KELVIN + 20
    )
    return units.agg(
        F.count("*").alias("n_units"),
        F.regr_intercept("log_fade", "coldness").alias("intercept"),
        F.regr_slope("log_fade", "coldness").alias("slope"),
    ).withColumn("factor_10c", F.exp(F.col("slope") * inverse_temp_delta))
