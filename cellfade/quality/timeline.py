"""Quality checks on each unit's time series: conflicting, late and missing readings, and stuck gauges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.functions.battery import DAY_SECONDS, HOUR_SECONDS, capacity, epoch_day
from cellfade.functions.numbers import difference, floor_div, is_decimal
from cellfade.operators.cleaning import clean, drop_zeros, is_clean
from cellfade.operators.series import (
    SeriesSize,
    ColumnMap,
    transform_by_series_size,
    runs,
)
from cellfade.operators.skew import join_group_stats, repartition_unless_skewed
from cellfade.schema import (
    CHARGE,
    DAY,
    ENERGY,
    LOADED_AT,
    SOURCE_FILE,
    TEMPERATURE,
    TIEBREAK_COLUMNS,
    TIME,
    UNIT,
)

_SLICE_WIDTH_FACTOR = 24


def find_timestamp_conflicts(readings: DataFrame) -> DataFrame:
    """Find (unit, timestamp) keys with multiple clean readings. ``n_variants`` is 1 for exact duplicates."""

    def aggregate_by_timestamp(df: DataFrame, size: SeriesSize) -> DataFrame:
        def count_distinct(column: Column | str) -> Column:
            return (
                F.count_distinct(column)
                if size is SeriesSize.CROWDED
                else F.size(F.collect_set(column)).cast("long")
            )

        df = clean(df)
        partition_keys = [TIME, *size.piece]
        if size is not SeriesSize.CROWDED:
            df = df.withColumn(
                "n_tied", F.count("*").over(Window.partitionBy(partition_keys))
            ).filter("n_tied > 1")
        return df.groupBy(*size.piece, TIME).agg(
            F.count("*").alias("n_readings"),
            count_distinct(F.struct(*TIEBREAK_COLUMNS)).alias("n_variants"),
            count_distinct(SOURCE_FILE).alias("n_files"),
            F.min(capacity()).alias("min_capacity"),
            F.max(capacity()).alias("max_capacity"),
        )

    return transform_by_series_size(readings, aggregate_by_timestamp).filter(
        "n_readings > 1"
    )


def summarize_late_arrivals(readings: DataFrame) -> DataFrame:
    """Summarize, by load date, the clean readings that were loaded after a newer reading from the same unit."""
    cleaned = clean(readings).select(UNIT, TIME, LOADED_AT)
    loads = cleaned.groupBy(
        UNIT, F.to_date(LOADED_AT).alias("load_date"), LOADED_AT
    ).agg(F.max(TIME).alias("newest"), F.count("*").alias("n_rows"))

    def max_preceding_time(partition_keys: list[str], order_column: str) -> Column:
        preceding_window = (
            Window.partitionBy(partition_keys)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("newest").over(preceding_window)

    daily_max_times = loads.groupBy(UNIT, "load_date").agg(
        F.max("newest").alias("newest")
    )
    prior_max_times = daily_max_times.select(
        UNIT, "load_date", max_preceding_time([UNIT], "load_date").alias("before_date")
    )
    high_watermarks = (
        loads.withColumn("on_date", max_preceding_time([UNIT, "load_date"], LOADED_AT))
        .join(prior_max_times, [UNIT, "load_date"])
        .select(
            UNIT,
            LOADED_AT,
            "n_rows",
            F.greatest("on_date", "before_date").alias("frontier"),
        )
    )

    is_late = F.col("frontier") > F.col(TIME)
    return (
        join_group_stats(cleaned, high_watermarks, [UNIT, LOADED_AT], "n_rows")
        .groupBy(F.to_date(LOADED_AT).alias("load_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_late).alias("n_late"),
            F.count_distinct(F.when(is_late, F.col(UNIT))).alias("n_late_units"),
            F.max(F.when(is_late, F.try_subtract("frontier", TIME))).alias(
                "max_seconds_behind"
            ),
        )
    )


def find_long_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of more than a day between a unit's consecutive clean readings, and count the dropped rows in each.

    Such a gap always runs from one day's last reading to another day's first, so daily aggregates are sufficient.
    """
    reading = F.struct(TIME, ENERGY, CHARGE)
    daily_bounds = (
        clean(readings)
        .groupBy(UNIT, epoch_day().alias(DAY))
        .agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
    )
    dropped_counts = (
        readings.filter(~is_clean(readings) & (F.col(UNIT) != 0) & F.isnotnull(TIME))
        .groupBy(UNIT, epoch_day().alias(DAY), TIME)
        .count()
    )

    def count_dropped(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    daily_stats = (
        daily_bounds.join(dropped_counts, [UNIT, DAY], "full")
        .groupBy(UNIT, DAY, "first", "last")
        .agg(
            count_dropped(F.isnotnull(TIME)).alias("all_day"),
            count_dropped(F.col(TIME) < F.col("first")[TIME]).alias("before_first"),
            count_dropped(F.col(TIME) <= F.col("last")[TIME]).alias("through_last"),
        )
    )
    unit_window = Window.partitionBy(UNIT).orderBy(DAY)
    dropped_on_prior_days = F.sum("all_day").over(unit_window) - F.col("all_day")
    return (
        daily_stats.withColumns(
            {
                name: dropped_on_prior_days + F.col(name)
                for name in ("before_first", "through_last")
            }
        )
        .filter(F.isnotnull("first"))
        .select(
            UNIT,
            F.lag(F.col("last")[TIME]).over(unit_window).alias("gap_start"),
            F.col("first")[TIME].alias("gap_end"),
            (F.lag(capacity("last")).over(unit_window) - capacity("first")).alias(
                "capacity_lost"
            ),
            (F.col("before_first") - F.lag("through_last").over(unit_window)).alias(
                "n_dropped"
            ),
        )
        .filter(difference("gap_end", "gap_start") > DAY_SECONDS)
    )


def find_stuck_gauges(readings: DataFrame, min_timestamps: int = 5) -> DataFrame:
    """Find runs of readings with constant energy and charge over at least ``min_timestamps`` distinct timestamps.

    If a timestamp has several gauge values, only the minimum can continue a run and only the maximum can start one.
    """
    is_moving = is_decimal("vehicle_speed_kph") & (
        F.col("vehicle_speed_kph").try_cast("double") > 0
    )

    def is_unchanged(previous: ColumnMap, current: ColumnMap) -> Column:
        return (previous[ENERGY] == current[ENERGY]) & (
            previous[CHARGE] == current[CHARGE]
        )

    def find_constant_runs(df: DataFrame, size: SeriesSize) -> DataFrame:
        group_keys = [*size.piece, TIME]
        series = (
            clean(df)
            .groupBy(*group_keys, ENERGY, CHARGE)
            .agg(
                F.count("*").alias("n_readings"),
                F.count_if("is_moving").alias("n_moving"),
            )
        )
        if size is SeriesSize.CROWDED:
            gauge = F.struct(ENERGY, CHARGE, "n_readings", "n_moving")
            extremes = F.array_distinct(F.array(F.min(gauge), F.max(gauge)))
            series = (
                series.groupBy(group_keys)
                .agg(extremes.alias("gauges"))
                .select(*group_keys, F.inline("gauges"))
            )
        totals = {
            "n_times": F.lit(1),
            "n_readings": F.col("n_readings"),
            "n_moving": F.col("n_moving"),
        }
        return runs(series, size, [ENERGY, CHARGE], is_unchanged, totals)

    return (
        transform_by_series_size(
            readings.withColumn("is_moving", is_moving), find_constant_runs
        )
        .filter(F.col("n_times") >= min_timestamps)
        .select(
            UNIT,
            F.col("first")[TIME].alias("start_time"),
            F.col("last")[TIME].alias("end_time"),
            "n_readings",
            F.col("first")[ENERGY].alias("energy"),
            F.col("first")[CHARGE].alias("charge"),
            (F.col("n_moving") > 0).alias("moving"),
        )
    )


def impute_temperatures(
    readings: DataFrame, tolerance_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Impute missing temperatures per unit and timestamp from the nearest known values within ``tolerance_seconds``.

    Each series is partitioned into time slices. Known values near a slice boundary are replicated to the adjacent one.
    """
    df = drop_zeros(readings, [UNIT, TIME]).withColumn(
        "known", F.when(~F.isnan(TEMPERATURE), F.col(TEMPERATURE))
    )
    overlap_seconds = F.when(F.isnotnull("known"), tolerance_seconds).otherwise(0)
    bounds = F.try_subtract(TIME, overlap_seconds), F.try_add(TIME, overlap_seconds)
    slice_ids = F.sequence(
        *(
            floor_div(F.coalesce(bound, TIME), _SLICE_WIDTH_FACTOR * tolerance_seconds)
            for bound in bounds
        )
    )
    sliced = repartition_unless_skewed(
        df.select(UNIT, TIME, "known", F.explode(slice_ids).alias("slice")),
        [UNIT, "slice"],
    )
    window_sql = f"IGNORE NULLS OVER (PARTITION BY {UNIT}, slice ORDER BY {TIME})"

    def keep_within_tolerance(neighbour: str) -> Column:
        return F.when(
            F.abs(F.col(neighbour)[TIME] - F.col(TIME)) <= tolerance_seconds,
            F.col(neighbour),
        )

    missing_temperatures = (
        sliced.groupBy(UNIT, "slice", TIME)
        .agg(F.min("known").alias("known"))
        .withColumn("point", F.when(F.isnotnull("known"), F.struct(TIME, "known")))
        .withColumns(
            {
                "before": F.expr(f"lag(point) {window_sql}"),
                "after": F.expr(f"lead(point) {window_sql}"),
            }
        )
        .filter(F.isnull("known"))
        .withColumns(
            {
                "before": keep_within_tolerance("before"),
                "after": keep_within_tolerance("after"),
            }
        )
    )
    before, after = F.col("before"), F.col("after")
    delta = (
        (after["known"] - before["known"])
        * (F.col(TIME) - before[TIME])
        / (after[TIME] - before[TIME])
    )
    method = (
        F.when(before.isNotNull() & after.isNotNull(), "interpolated")
        .when(before.isNotNull() | after.isNotNull(), "nearest")
        .otherwise("none")
    )
    temperature = F.coalesce(before["known"] + delta, before["known"], after["known"])
    return missing_temperatures.select(
        UNIT, TIME, temperature.alias("temperature"), method.alias("method")
    )
