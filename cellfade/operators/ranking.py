"""Exact ranks, quantiles and medians within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellfade.functions.numbers import array_median
from cellfade.operators.skew import exceeds_row_count, skewed_group_predicate
from cellfade.settings import MAX_GROUP_ROWS
from cellfade.workspace import materialize

RANGE = "_range"


def with_range_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``RANGE``, an ID that increases with ``order_by`` and is shared by at most ``MAX_GROUP_ROWS`` rows.

    The result is materialized because range partitioning samples its bounds, which a retried job could not reproduce.
    """
    range_id = F.expr(
        f"monotonically_increasing_id() div {MAX_GROUP_ROWS.of(df.sparkSession)}"
    )
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(RANGE, range_id)
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Add ``n_below``, the number of preceding rows in the group, and ``n_total``, the group's row count.

    ``order_by`` must be unique within a group; a row counts ``weight`` times. Small inputs are ranked by a single task.
    """
    materialized_df = materialize(df)
    if exceeds_row_count(materialized_df, MAX_GROUP_ROWS.of(df.sparkSession)):
        return rank_in_ranges(materialized_df, keys, order_by, weight)
    row_weight = F.col(weight) if weight else F.lit(1)
    w = Window.partitionBy(*keys)
    ranks = {
        "n_below": _exclusive_running_sum(row_weight, w.orderBy(*order_by)),
        "n_total": F.sum(row_weight).over(w),
    }
    return materialized_df.coalesce(1).withColumns(ranks)


def rank_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Distributed ``with_rank``: rank within each range, then offset by the totals of the preceding ranges."""
    row_weight = F.col(weight) if weight else F.lit(1)
    w = Window.partitionBy(*keys)
    ranged = with_range_id(df, [*keys, *order_by])
    offsets = (
        ranged.groupBy(*keys, RANGE)
        .agg(F.sum(row_weight).alias("_size"))
        .select(
            *keys,
            RANGE,
            _exclusive_running_sum(F.col("_size"), w.orderBy(RANGE)).alias("_offset"),
            F.sum("_size").over(w).alias("n_total"),
        )
    )
    return (
        ranged.withColumn(
            "n_below",
            _exclusive_running_sum(
                row_weight, Window.partitionBy(*keys, RANGE).orderBy(*order_by)
            ),
        )
        .join(offsets, [*keys, RANGE])
        .withColumn("n_below", F.col("_offset") + F.col("n_below"))
        .drop(RANGE, "_offset")
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def ranked_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct non-null values with their count ``n_equal``, ranked as in ``with_rank``."""
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("n_equal"))
    )
    return with_rank(counts, keys, [column], "n_equal")


def quantile(column: str, probability: float) -> Column:
    """Build an aggregate over ``ranked_values`` that computes the exact quantile with linear interpolation."""
    position = (F.col("n_total") - 1) * probability

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= index, F.col(column)))

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    *aggs: Column,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Compute exact medians and any extra ``aggs`` per group. ``columns`` maps output names to input columns.

    Values are collected into arrays only for groups counted as small; skewed groups use distributed ranking. Pass
    ``superset`` to count group sizes on a DataFrame that is cheaper to read than ``df``. Keys must not be null.
    """
    keys = list(keys)
    is_skewed = skewed_group_predicate(df if superset is None else superset, keys)

    def median_if_small(column: str) -> Column:
        return array_median(
            F.collect_list(
                column if is_skewed is None else F.when(~is_skewed, F.col(column))
            )
        )

    summary = df.groupBy(*keys).agg(
        *(median_if_small(column).alias(name) for name, column in columns.items()),
        *aggs,
    )
    if is_skewed is None:
        return summary
    for name, column in columns.items():
        ranked = ranked_values(df.filter(is_skewed), keys, column)
        skewed_medians = ranked.groupBy(*keys).agg(
            quantile(column, 0.5).alias("_median")
        )
        summary = (
            summary.join(skewed_medians, keys, "left")
            .withColumn(name, F.coalesce(name, "_median"))
            .drop("_median")
        )
    return summary
