"""Order-dependent operations on each unit's time series that avoid sorting a large unit in a single task.

One vehicle can account for a third of all readings, and Spark doesn't split a window partition, so rows are first
counted per unit. Most series are short and need one shuffle and a plain window. A long series is split into slices, by
day by default: a window within each slice handles the interior rows, and a second window over just the boundary rows
connects the slices. If there are too many boundary rows, as with millisecond timestamps, they are split again into
ranges by row count.
"""

from collections.abc import Callable, Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.functions.battery import epoch_day
from cellfade.operators.cleaning import drop_zeros
from cellfade.operators.ranking import RANGE, with_range_id
from cellfade.operators.skew import MAX_COLLECTED_GROUPS, in_groups_predicate
from cellfade.schema import DAY, TIME, UNIT
from cellfade.settings import MAX_GROUP_ROWS

ColumnMap = Mapping[str, Column]
LinkExpression = Callable[[ColumnMap, ColumnMap], Column]


class SeriesSize(Enum):
    """How much of a series one task may process. A plan for a larger size is also correct for a smaller one."""

    SHORT = "a whole series"
    LONG = "a day of it"
    CROWDED = "a day once each second's readings are reduced to a few, and a range of the days' edges"

    @property
    def piece(self) -> list[str]:
        """The partition columns for this size class."""
        return [UNIT] if self is SeriesSize.SHORT else [DAY, UNIT]


def transform_by_series_size(
    readings: DataFrame, transform: Callable[[DataFrame, SeriesSize], DataFrame]
) -> DataFrame:
    """Apply ``transform`` separately to the short series and to the rest, passing it the size class of each set.

    Except for ``CROWDED`` series, its input is partitioned by ``size.piece``, so grouping by any superset of those
    columns needs no further shuffle. ``readings`` should be a materialized table: counting rows before cleaning reads
    only the unit and time columns. Rows without a unit or a time are dropped.
    """
    dated = drop_zeros(readings, [UNIT, TIME]).withColumn(DAY, epoch_day())

    def apply_transform(df: DataFrame, size: SeriesSize) -> DataFrame:
        return transform(
            df if size is SeriesSize.CROWDED else df.repartition(*size.piece), size
        ).drop(DAY)

    is_long, size = classify_series_sizes(
        dated.groupBy(UNIT, DAY).agg(F.count("*").alias("day_rows"))
    )
    if size is SeriesSize.SHORT:
        return apply_transform(dated, size)
    return apply_transform(dated.filter(~is_long), SeriesSize.SHORT).unionByName(
        apply_transform(dated.filter(is_long), size)
    )


def classify_series_sizes(daily_counts: DataFrame) -> tuple[Column, SeriesSize]:
    """Return a predicate matching all series that aren't short, and their largest size class.

    ``daily_counts`` holds ``day_rows`` per unit-day. If there are too many such series to collect, the predicate
    matches all series.
    """
    limit = MAX_GROUP_ROWS.of(daily_counts.sparkSession)
    is_crowded = F.greatest(F.max("day_rows"), F.count("*")) > limit
    unit_sizes = daily_counts.groupBy(F.col(UNIT).alias("key")).agg(
        F.sum("day_rows").alias("n"), is_crowded.alias("is_crowded")
    )
    long_units = (
        unit_sizes.filter(F.col("n") > limit)
        .orderBy(F.desc("is_crowded"))
        .take(MAX_COLLECTED_GROUPS + 1)
    )
    if not long_units:
        return F.lit(False), SeriesSize.SHORT
    is_long = (
        in_groups_predicate(UNIT, long_units)
        if len(long_units) <= MAX_COLLECTED_GROUPS
        else F.lit(True)
    )
    return is_long, SeriesSize.CROWDED if long_units[0].is_crowded else SeriesSize.LONG


def deduplicate_by_timestamp(
    readings: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first reading by ``order_by`` per partition and timestamp, leaving at most 86,400 rows per unit-day."""
    return (
        readings.groupBy(*partition_by, TIME)
        .agg(F.min(F.struct(*order_by)).alias("least"))
        .select(*partition_by, TIME, "least.*")
    )


def with_lag_columns(
    series: DataFrame,
    size: SeriesSize,
    lag_columns: Mapping[str, str],
    order_by: Sequence[str] = (TIME,),
    slice_by: str = DAY,
) -> DataFrame:
    """Add values from the unit's previous row, null for its first. ``lag_columns`` maps new names to source columns.

    The ``slice_by`` column must be non-decreasing along ``order_by``. It limits how much of a long series one task
    sorts.
    """

    def build_lag_exprs(window: Window) -> dict[str, Column]:
        return {
            name: F.lag(source).over(window) for name, source in lag_columns.items()
        }

    if size is SeriesSize.SHORT:
        return series.withColumns(
            build_lag_exprs(Window.partitionBy(UNIT).orderBy(*order_by))
        )

    slice_window = Window.partitionBy(slice_by, UNIT).orderBy(*order_by)
    start_flag = f"_opens_{slice_by}"
    end_flag = f"_closes_{slice_by}"
    flags = {
        start_flag: F.lag(slice_by).over(slice_window).isNull(),
        end_flag: F.lead(slice_by).over(slice_window).isNull(),
    }
    flagged = series.withColumns(build_lag_exprs(slice_window) | flags)
    boundary_rows = flagged.filter(f"{start_flag} OR {end_flag}")
    boundary_order = [slice_by, end_flag]
    if size is SeriesSize.CROWDED:
        ranged = with_range_id(boundary_rows, [UNIT, *boundary_order])
        lagged_boundaries = with_lag_columns(
            ranged, SeriesSize.LONG, lag_columns, boundary_order, RANGE
        ).drop(RANGE)
    else:
        lagged_boundaries = with_lag_columns(
            boundary_rows, SeriesSize.SHORT, lag_columns, boundary_order
        )
    return (
        flagged.filter(f"NOT {start_flag}")
        .unionByName(lagged_boundaries.filter(start_flag))
        .drop(*flags)
    )


def runs(
    series: DataFrame,
    size: SeriesSize,
    value_columns: Sequence[str],
    is_linked: LinkExpression,
    totals: ColumnMap,
) -> DataFrame:
    """Split each unit's series into maximal runs of consecutive linked rows (gaps and islands).

    Rows are ordered by time and ``value_columns``, which together must be unique. ``is_linked`` receives those columns
    for two consecutive rows. Each run has the unit, ``first`` and ``last`` structs of those columns, and the summed
    ``totals``.
    """
    fields = [TIME, *value_columns]
    last_columns = {field: f"last_{field}" for field in fields}

    def merge_runs(
        partial_runs: DataFrame, partition_by: list[str], should_merge: LinkExpression
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*fields)
        previous = {
            field: F.lag(last).over(window) for field, last in last_columns.items()
        }
        return (
            partial_runs.withColumn(
                "_opens",
                ~should_merge(
                    previous, {field: F.col(field) for field in fields}
                ).eqNullSafe(True),
            )
            .withColumns(
                {
                    "_run": F.count_if("_opens").over(
                        window.rowsBetween(Window.unboundedPreceding, 0)
                    ),
                    "_closes": F.lead("_opens").over(window),
                }
            )
            .groupBy(*partition_by, "_run")
            .agg(
                F.expr("_run = 1 OR any(_closes IS NULL) AS _at_edge"),
                *(
                    F.expr(f"max({field}) FILTER (WHERE _opens) AS {field}")
                    for field in fields
                ),
                *(
                    F.expr(f"max({last}) FILTER (WHERE _closes IS NOT FALSE) AS {last}")
                    for last in last_columns.values()
                ),
                *(F.sum(name).alias(name) for name in totals),
            )
        )

    def select_output(merged_runs: DataFrame) -> DataFrame:
        last = F.struct(
            *(F.col(name).alias(field) for field, name in last_columns.items())
        )
        return merged_runs.select(
            UNIT, F.struct(*fields).alias("first"), last.alias("last"), *totals
        )

    def is_linked_across_days(previous: ColumnMap, current: ColumnMap) -> Column:
        return (epoch_day(previous[TIME]) != epoch_day(current[TIME])) & is_linked(
            previous, current
        )

    def is_linked_across_ranges(previous: ColumnMap, current: ColumnMap) -> Column:
        previous_range = F.lag(RANGE).over(Window.partitionBy(UNIT).orderBy(*fields))
        return (previous_range != F.col(RANGE)) & is_linked_across_days(
            previous, current
        )

    single_row_runs = series.withColumns(
        {**{last: F.col(field) for field, last in last_columns.items()}, **totals}
    )
    merged = merge_runs(single_row_runs, size.piece, is_linked)
    if size is SeriesSize.SHORT:
        return select_output(merged)
    interior_runs = select_output(merged.filter("NOT _at_edge"))
    boundary_runs = merged.filter("_at_edge")
    if size is SeriesSize.LONG:
        return interior_runs.unionByName(
            select_output(merge_runs(boundary_runs, [UNIT], is_linked_across_days))
        )
    range_runs = merge_runs(
        with_range_id(boundary_runs, [UNIT, *fields]),
        [UNIT, RANGE],
        is_linked_across_days,
    )
    cross_range_runs = merge_runs(
        range_runs.filter("_at_edge"), [UNIT], is_linked_across_ranges
    )
    return interior_runs.unionByName(
        select_output(range_runs.filter("NOT _at_edge"))
    ).unionByName(select_output(cross_range_runs))
