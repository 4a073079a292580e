"""Per-battery capacity trends over time and mileage.

Most of these analyses build on daily capacities. A unit has at most one row per day regardless of its reporting
frequency, so the size of a per-unit window partition is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.functions.battery import (
    HOUR_SECONDS,
    capacity,
    epoch_day,
    normalized_fleet_name,
    parse_odometer,
)
from cellfade.functions.numbers import difference, floor_div, floor_double
from cellfade.operators.cleaning import clean
from cellfade.operators.ranking import exact_medians
from cellfade.operators.rates import with_capacity
from cellfade.operators.series import deduplicate_by_timestamp
from cellfade.operators.skew import repartition_unless_skewed
from cellfade.schema import CHARGE, DAY, ENERGY, TIME, UNIT
from cellfade.workspace import materialize

_HALF_LIVES_PER_SLICE = 24
# After this many half-lives, a double-precision weight underflows to zero.
_HALF_LIVES_TO_UNDERFLOW = 1_075


def compute_daily_capacity(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate clean readings to the median ``capacity`` per unit and day, plus any ``extra_aggs``."""
    dated = readings.withColumn(DAY, epoch_day())
    return exact_medians(
        with_capacity(clean(dated)),
        [UNIT, DAY],
        {"capacity": "capacity"},
        *extra_aggs,
        superset=dated,
    )


def _unit_window_by_day() -> Window:
    return Window.partitionBy(UNIT).orderBy(DAY)


def compute_daily_trend(readings: DataFrame) -> DataFrame:
    """Return daily capacities with a 30-day moving average and the loss per day since the previous observed day."""
    window = _unit_window_by_day()
    loss = (F.lag("capacity").over(window) - F.col("capacity")) / (
        F.col(DAY) - F.lag(DAY).over(window)
    )
    return compute_daily_capacity(readings, F.count("*").alias("n_readings")).select(
        UNIT,
        DAY,
        "n_readings",
        "capacity",
        F.avg("capacity").over(window.rangeBetween(-29, 0)).alias("capacity_30d"),
        loss.alias("loss_per_day"),
    )


def compute_state_of_health(readings: DataFrame, n_days: int = 3) -> DataFrame:
    """Divide each unit's mean capacity over its last ``n_days`` observed days by that over its first ``n_days``."""
    numbered = compute_daily_capacity(readings).withColumns(
        {
            "place": F.row_number().over(_unit_window_by_day()),
            "of": F.count("*").over(Window.partitionBy(UNIT)),
        }
    )
    return (
        numbered.groupBy(UNIT)
        .agg(
            F.count("*").alias("n_days"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.avg(F.when(F.col("place") <= n_days, F.col("capacity"))).alias(
                "initial_capacity"
            ),
            F.avg(
                F.when(F.col("place") > F.col("of") - n_days, F.col("capacity"))
            ).alias("current_capacity"),
        )
        .withColumn("health", F.try_divide("current_capacity", "initial_capacity"))
    )


def find_fastest_fading_units(
    readings: DataFrame, top_n: int = 10, min_span_days: int = 30
) -> DataFrame:
    """Return each fleet's ``top_n`` units by relative capacity loss per day, assigning units to their latest fleet."""
    with_fleet = readings.withColumn("fleet", normalized_fleet_name())
    latest_fleet = F.max(F.when(F.col("fleet") != "", F.struct(TIME, "fleet"))).alias(
        "latest"
    )
    unit_fade = (
        compute_daily_capacity(with_fleet, latest_fleet)
        .groupBy(UNIT)
        .agg(
            F.coalesce(F.max("latest")["fleet"], F.lit("")).alias("fleet"),
            (F.max(DAY) - F.min(DAY)).alias("span_days"),
            F.min_by("capacity", DAY).alias("first"),
            F.max_by("capacity", DAY).alias("last"),
        )
        .filter((F.col("span_days") >= min_span_days) & (F.col("first") > 0))
        .withColumn(
            "fade_per_day",
            F.try_divide(1 - F.col("last") / F.col("first"), "span_days"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("fleet").orderBy(F.desc("fade_per_day"), UNIT)
    )
    ranked = unit_fade.select(
        "fleet", rank.alias("place"), UNIT, "span_days", "fade_per_day"
    )
    return ranked.filter(F.col("place") <= top_n)


def compute_retention_by_mileage(
    readings: DataFrame, band_km: int = 10_000
) -> DataFrame:
    """Compute the median fraction of initial capacity retained, per odometer band."""
    daily_retention = (
        compute_daily_capacity(
            readings.withColumn("metres", parse_odometer()),
            F.max("metres").alias("metres"),
        )
        .withColumn("first", F.first("capacity").over(_unit_window_by_day()))
        .filter((F.col("first") > 0) & F.isnotnull("metres"))
        .select(
            UNIT,
            (floor_double(F.col("metres") / (1_000 * band_km)) * band_km).alias(
                "band_km"
            ),
            (F.col("capacity") / F.col("first")).alias("retention"),
        )
    )
    counts = F.count("*").alias("n_days"), F.count_distinct(UNIT).alias("n_units")
    band_stats = exact_medians(
        materialize(daily_retention),
        ["band_km"],
        {"median_retention": "retention"},
        *counts,
    )
    return band_stats.select("band_km", "n_days", "n_units", "median_retention")


def find_low_capacity_onsets(
    daily_capacity: DataFrame, threshold_ratio: float = 0.9
) -> DataFrame:
    """Return the first day of each run with capacity below ``threshold_ratio`` times the unit's prior ``peak``."""
    peak = F.max("capacity").over(
        _unit_window_by_day().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_capacity.withColumn("peak", peak)
        .withColumn(
            "is_low",
            F.coalesce(
                F.col("capacity") < threshold_ratio * F.col("peak"), F.lit(False)
            ),
        )
        .withColumn(
            "was_low", F.lag("is_low", default=False).over(_unit_window_by_day())
        )
        .filter("is_low AND NOT was_low")
        .select(UNIT, DAY, "capacity", "peak")
    )


def smoothed(readings: DataFrame, half_life_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Compute an exponentially weighted moving average of each unit's capacity over irregularly spaced readings.

    The recurrence ``S = w * S + (1 - w) * capacity`` unrolls to a sum in which each reading's term decays with its
    age. Within a time slice, this is a running sum of terms scaled to the slice's first timestamp. The carry-over from
    earlier slices is computed from their totals.
    """

    def decay_factor(start_time: Column | str, end_time: Column | str) -> Column:
        return F.pow(0.5, difference(end_time, start_time) / half_life_seconds)

    slice_keys = [UNIT, "slice"]
    sliced = repartition_unless_skewed(
        readings.withColumn(
            "slice", floor_div(TIME, _HALF_LIVES_PER_SLICE * half_life_seconds)
        ),
        slice_keys,
    )
    slice_window = Window.partitionBy(slice_keys).orderBy(TIME)
    weighted_capacity = (
        1 - decay_factor(F.lag(TIME).over(slice_window), TIME)
    ) * F.col("capacity")
    terms = (
        deduplicate_by_timestamp(clean(sliced), slice_keys, [ENERGY, CHARGE])
        .select(*slice_keys, TIME, capacity().alias("capacity"))
        .withColumn(
            "term",
            F.coalesce(weighted_capacity, F.lit(0.0))
            / decay_factor(F.first(TIME).over(slice_window), TIME),
        )
    )

    unit_window = Window.partitionBy(UNIT).orderBy("slice")
    lookback_window = unit_window.rangeBetween(
        -(_HALF_LIVES_TO_UNDERFLOW // _HALF_LIVES_PER_SLICE + 2), -1
    )
    first_weight = F.coalesce(
        decay_factor(F.lag("end").over(unit_window), "start"), F.lit(0.0)
    )
    initial_level = F.aggregate(
        "earlier",
        "first_term",
        lambda acc, x: acc + x.total * decay_factor(x.start, "start"),
    )
    initial_levels = (
        terms.groupBy(slice_keys)
        .agg(
            F.min(TIME).alias("start"),
            F.max(TIME).alias("end"),
            F.min_by("capacity", TIME).alias("first_capacity"),
            F.sum("term").alias("later_terms"),
        )
        .withColumn("first_term", (1 - first_weight) * F.col("first_capacity"))
        .withColumn("total", F.col("first_term") + F.col("later_terms"))
        .withColumn(
            "earlier", F.collect_list(F.struct("start", "total")).over(lookback_window)
        )
        .select(*slice_keys, "start", initial_level.alias("opening"))
    )
    return (
        terms.withColumn("so_far", F.sum("term").over(slice_window))
        .join(initial_levels.hint("merge"), slice_keys, "left")
        .select(
            UNIT,
            TIME,
            "capacity",
            ((F.col("opening") + F.col("so_far")) * decay_factor("start", TIME)).alias(
                "smoothed"
            ),
        )
    )
