"""Vehicle usage analyses: temperature exposure, discharge cycles, charging sessions and trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.functions.battery import (
    capacity,
    epoch_week,
    parse_odometer,
    temperature_band,
)
from cellfade.functions.numbers import array_median, difference
from cellfade.operators.cleaning import clean
from cellfade.operators.series import (
    SeriesSize,
    ColumnMap,
    deduplicate_by_timestamp,
    transform_by_series_size,
    runs,
    with_lag_columns,
)
from cellfade.schema import CHARGE, ENERGY, TEMPERATURE, TIEBREAK_COLUMNS, TIME, UNIT

# Longer gaps between consecutive readings are treated as unobserved, since vehicle activity during them is unknown.
MAX_OBSERVED_GAP_SECONDS = 1_800


def _is_within_max_gap(earlier_time: Column | str, later_time: Column | str) -> Column:
    return difference(later_time, earlier_time) <= MAX_OBSERVED_GAP_SECONDS


def _session_time_bounds() -> tuple[Column, Column]:
    return F.col("first")[TIME].alias("start_time"), F.col("last")[TIME].alias(
        "end_time"
    )


def _session_delta(field: str) -> Column:
    return F.try_subtract(F.col("last")[field], F.col("first")[field])


def compute_temperature_exposure(readings: DataFrame) -> DataFrame:
    """Compute the observed seconds and time-weighted mean state of charge per unit and temperature band."""
    seconds = F.col(TIME) - F.col("since")

    def aggregate_exposure(df: DataFrame, size: SeriesSize) -> DataFrame:
        series = deduplicate_by_timestamp(
            clean(df), size.piece, [ENERGY, CHARGE, TEMPERATURE]
        )
        return (
            with_lag_columns(series, size, {"since": TIME})
            .filter(_is_within_max_gap("since", TIME))
            .groupBy(UNIT, temperature_band().alias("band"))
            .agg(
                F.sum(seconds).alias("seconds"),
                (F.sum(seconds * F.col(CHARGE)) / F.sum(seconds)).alias("avg_charge"),
            )
            .withColumn(
                "share",
                F.col("seconds") / F.sum("seconds").over(Window.partitionBy(UNIT)),
            )
        )

    return transform_by_series_size(readings, aggregate_exposure).select(
        UNIT, "band", "seconds", "share", "avg_charge"
    )


def compute_loss_per_cycle(readings: DataFrame, n_readings: int = 25) -> DataFrame:
    """Compute each unit's capacity loss per observed equivalent full cycle.

    The loss is the median capacity of the first ``n_readings`` minus that of the last ``n_readings``.
    """
    charge_drop = F.when(
        _is_within_max_gap("since", TIME) & (F.col("from") > F.col(CHARGE)),
        F.col("from") - F.col(CHARGE),
    )
    cycles = (F.sum(charge_drop.otherwise(0.0)) / 100).alias("cycles")

    def aggregate_cycles_and_loss(df: DataFrame, size: SeriesSize) -> DataFrame:
        series = deduplicate_by_timestamp(clean(df), size.piece, [ENERGY, CHARGE])
        lagged = with_lag_columns(series, size, {"since": TIME, "from": CHARGE})
        if size is SeriesSize.SHORT:
            capacities = F.sort_array(
                F.collect_list(F.struct(TIME, capacity().alias("capacity")))
            )["capacity"]
            slice_len = F.least(F.size(capacities), F.lit(n_readings))
            loss = array_median(F.slice(capacities, 1, slice_len)) - array_median(
                F.slice(capacities, -slice_len, slice_len)
            )
            return lagged.groupBy(UNIT).agg(cycles, loss.alias("capacity_lost"))
        return (
            lagged.groupBy(UNIT)
            .agg(cycles)
            .join(_median_of_first_n(series, F.asc(TIME), n_readings, "initial"), UNIT)
            .join(_median_of_first_n(series, F.desc(TIME), n_readings, "final"), UNIT)
            .selectExpr(UNIT, "cycles", "initial - final AS capacity_lost")
        )

    return transform_by_series_size(readings, aggregate_cycles_and_loss).withColumn(
        "loss_per_cycle", F.try_divide("capacity_lost", "cycles")
    )


def _median_of_first_n(
    series: DataFrame, order_by: Column, n_readings: int, output_col: str
) -> DataFrame:
    """Return the median capacity of each unit's first ``n_readings``, sorted by ``order_by``.

    Spark applies the row limit within each task before the shuffle, so no task has to sort a unit's entire series.
    """
    ranked = series.withColumn(
        "place", F.row_number().over(Window.partitionBy(UNIT).orderBy(order_by))
    )
    return (
        ranked.filter(F.col("place") <= n_readings)
        .groupBy(UNIT)
        .agg(F.median(capacity()).alias(output_col))
    )


def detect_charging_sessions(readings: DataFrame, min_steps: int = 3) -> DataFrame:
    """Find sessions where energy rises and charge doesn't fall, estimating capacity as energy gain over charge gain."""

    def is_charging(previous: ColumnMap, current: ColumnMap) -> Column:
        is_increasing = (current[ENERGY] > previous[ENERGY]) & (
            current[CHARGE] >= previous[CHARGE]
        )
        return _is_within_max_gap(previous[TIME], current[TIME]) & is_increasing

    def sessionize(df: DataFrame, size: SeriesSize) -> DataFrame:
        value_cols = [ENERGY, CHARGE]
        return runs(
            deduplicate_by_timestamp(clean(df), size.piece, value_cols),
            size,
            value_cols,
            is_charging,
            {"n_readings": F.lit(1)},
        )

    return (
        transform_by_series_size(readings, sessionize)
        .filter(F.col("n_readings") > min_steps)
        .select(
            UNIT,
            *_session_time_bounds(),
            (F.col("n_readings") - 1).alias("n_steps"),
            _session_delta(ENERGY).alias("energy_gained"),
            _session_delta(CHARGE).alias("charge_gained"),
        )
        .withColumn("capacity", F.try_divide("energy_gained", "charge_gained"))
    )


def detect_trips(readings: DataFrame) -> DataFrame:
    """Find trips as runs of increasing odometer readings, with energy consumption per km and mean temperature."""

    def is_moving(previous: ColumnMap, current: ColumnMap) -> Column:
        return _is_within_max_gap(previous[TIME], current[TIME]) & (
            current["metres"] > previous["metres"]
        )

    def sessionize(df: DataFrame, size: SeriesSize) -> DataFrame:
        series = deduplicate_by_timestamp(
            clean(df).filter(F.isnotnull("metres")),
            size.piece,
            [*TIEBREAK_COLUMNS, "metres"],
        )
        totals = {"n_readings": F.lit(1), "degrees": F.col(TEMPERATURE)}
        return runs(series, size, [ENERGY, "metres"], is_moving, totals)

    return (
        transform_by_series_size(
            readings.withColumn("metres", parse_odometer()), sessionize
        )
        .filter(F.col("n_readings") > 1)
        .select(
            UNIT,
            *_session_time_bounds(),
            _session_delta("metres").alias("distance_m"),
            (-_session_delta(ENERGY)).alias("energy_used"),
            (-1000.0 * _session_delta(ENERGY) / _session_delta("metres") + 0.0).alias(
                "wh_per_km"
            ),
            (F.col("degrees") / F.col("n_readings")).alias("avg_temperature"),
        )
    )


def build_unit_sketches(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count clean readings and build a mergeable HyperLogLog sketch of their units per temperature band and week.

    With the default ``lg_config_k``, a sketch takes at most 16 kB and has a relative error below 1%.
    """
    return (
        clean(readings)
        .groupBy(temperature_band().alias("band"), epoch_week().alias("week"))
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg(UNIT, lg_config_k).alias("units"),
        )
    )


def estimate_units_per_band(sketches: DataFrame) -> DataFrame:
    """Estimate distinct units per band and week from one or more batches of ``build_unit_sketches`` output.

    A null week marks the band's estimate across all weeks.
    """
    return sketches.groupingSets([["band", "week"], ["band"]], "band", "week").agg(
        F.sum("n_readings").alias("n_readings"),
        F.hll_sketch_estimate(F.hll_union_agg("units")).alias("approx_units"),
    )
