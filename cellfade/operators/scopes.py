"""Scopes: materialized sets of (unit, day) keys that limit what incremental jobs read, shuffle and write."""

from collections.abc import Callable
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.operators.series import SeriesSize, classify_series_sizes
from cellfade.operators.skew import skew_aware_join
from cellfade.schema import DAY, UNIT
from cellfade.workspace import materialize

# Above this many distinct days, no day predicate is pushed down and the join alone filters by day.
_MAX_COLLECTED_DAYS = 100_000
_MAX_SKIPPED_GAPS = 20
_MAX_IN_LIST_VALUES = 200


def day_range_predicate(scope: DataFrame) -> Column:
    """Build a predicate of a few ranges covering the scope's days, for data skipping on tables sorted by day.

    The widest gaps are excluded. Gap width is measured relative to the distance from the Unix epoch. Otherwise only
    the gaps between days derived from millisecond timestamps would be chosen, and those contain almost no rows.
    """
    days = sorted(
        day for (day,) in scope.select(DAY).distinct().take(_MAX_COLLECTED_DAYS + 1)
    )
    if not 0 < len(days) <= _MAX_COLLECTED_DAYS:
        return F.lit(bool(days))
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    widest_gaps = nlargest(
        _MAX_SKIPPED_GAPS, gaps, key=lambda gap: (gap[1] - gap[0]) / max(map(abs, gap))
    )
    ranges = batched(sorted([days[0], *chain(*widest_gaps), days[-1]]), 2)
    return F.expr(
        " OR ".join(f"({DAY} >= {start} AND {DAY} <= {end})" for start, end in ranges)
    )


def in_list_predicate(keys: DataFrame, column: str) -> Column:
    """Build a data-skipping IN predicate from the ``column`` values in ``keys``; always true if there are too many."""
    values = [
        value
        for (value,) in keys.select(column).distinct().take(_MAX_IN_LIST_VALUES + 1)
    ]
    return (
        F.col(column).isin(values)
        if len(values) <= _MAX_IN_LIST_VALUES
        else F.lit(True)
    )


def scope_predicate(scope: DataFrame) -> Column:
    """Build a predicate that matches at least the scope's unit-days and can be pushed down to skip whole pages."""
    return day_range_predicate(scope) & in_list_predicate(scope, UNIT)


def filter_to_scope(
    scope: DataFrame, predicate: Column, may_be_crowded: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters rows to the scope's unit-days. ``predicate`` comes from ``scope_predicate``."""
    if may_be_crowded:
        return lambda df: skew_aware_join(
            df.filter(predicate), scope, [UNIT, DAY], "left_semi"
        )
    return lambda df: df.filter(predicate).join(scope, [UNIT, DAY], "left_semi")


def filter_to_matching_days(
    df: DataFrame, may_be_crowded: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``filter_to_scope`` transform for the unit-days present in ``df``."""
    scope = materialize(df.select(UNIT, DAY).distinct())
    return filter_to_scope(scope, scope_predicate(scope), may_be_crowded)


def filter_to_units(scope: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters rows to the scope's units, regardless of day."""
    unit_predicate = in_list_predicate(scope, UNIT)
    return lambda df: df.filter(unit_predicate).join(
        scope.select(UNIT), UNIT, "left_semi"
    )


def with_neighbouring_days(
    changed_days: DataFrame, existing_days: DataFrame
) -> DataFrame:
    """Return the changed unit-days plus the nearest day with readings on either side of each, at any distance.

    Both inputs hold deltas (``n_added``) to a day's reading count. ``affected`` is false for a day that only
    precedes a changed one: its rates remain valid, but it supplies a predecessor.
    """
    unit_window = Window.partitionBy(UNIT).orderBy(DAY)
    return (
        changed_days.selectExpr(UNIT, DAY, "n_added", "true AS touched")
        .unionByName(existing_days.selectExpr(UNIT, DAY, "n_added", "false AS touched"))
        .repartition(UNIT)
        .groupBy(UNIT, DAY)
        .agg(F.max("touched").alias("touched"), F.sum("n_added").alias("day_rows"))
        .filter("touched OR day_rows > 0")
        .withColumns(
            {
                "affected": F.col("touched")
                | F.lag("touched", default=False).over(unit_window),
                "precedes": F.lead("touched", default=False).over(unit_window),
            }
        )
        .filter("affected OR precedes")
        .select(UNIT, DAY, "affected", "day_rows")
    )


def max_series_size(scope: DataFrame) -> SeriesSize:
    """Return the size class of the largest series in a scope from ``with_neighbouring_days``."""
    return classify_series_sizes(scope)[1]
