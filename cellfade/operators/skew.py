"""Skew detection, and skew-aware repartitioning and joins that avoid sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cellfade.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from cellfade.workspace import materialize

MAX_COLLECTED_GROUPS = 10_000


def exceeds_row_count(df: DataFrame, limit: int) -> bool:
    """Return whether ``df`` has more than ``limit`` rows. Unlike a count, this stops reading once past the limit."""
    return bool(df.select().offset(limit).take(1))


def skewed_group_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Count rows per group and return a predicate matching groups too large for one task, or None if there are none.

    Composite keys are matched by hash, and if there are too many groups to collect, the predicate matches all rows.
    False positives are harmless: at worst, a small group is handled as if it were skewed.
    """
    is_single_bigint = len(keys) == 1 and dict(df.dtypes)[keys[0]] == "bigint"
    key_expr = keys[0] if is_single_bigint else _key_hash_sql(keys)
    skewed_groups = _find_skewed_groups(df, key_expr).take(MAX_COLLECTED_GROUPS + 1)
    return (
        in_groups_predicate(key_expr, skewed_groups)
        if len(skewed_groups) <= MAX_COLLECTED_GROUPS
        else F.lit(True)
    )


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that downstream windows and finer-grained aggregations share one shuffle.

    If any group is too large for one task, return ``df`` unchanged so that the next aggregation reduces it first.
    """
    return df.repartition(*keys) if skewed_group_predicate(df, keys) is None else df


def join_group_stats(
    df: DataFrame, stats: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Left-join a narrow ``stats`` table, one row per key, to ``df``. Its ``count_column`` holds each key's row count.

    Stats within the broadcast limit L are broadcast in full. Otherwise only the keys with more than 1/L of the rows
    are broadcast (there are fewer than L of them), and the evenly distributed remainder uses a shuffle join.
    """
    keys = list(keys)
    limit = MAX_BROADCAST_ROWS.of(df.sparkSession)
    stats = materialize(stats)
    if not exceeds_row_count(stats, limit):
        return df.join(F.broadcast(stats), keys, "left")
    n_rows = stats.agg(F.sum(count_column)).first()[0]
    hot_stats = F.broadcast(stats.filter(F.col(count_column) > n_rows / limit))
    return df.join(hot_stats, keys).unionByName(
        df.join(hot_stats, keys, "left_anti").join(stats, keys, "left")
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` with at most a few rows per key, on ``keys`` or a stricter ``condition``.

    A lookup within the broadcast limit is broadcast in full. Otherwise ``df`` is counted by key, and only the lookup
    rows for its hottest keys are broadcast. Adaptive query execution alone won't split a hot key when an aggregation
    follows the join.
    """
    on = list(keys) if condition is None else condition
    limit = MAX_BROADCAST_ROWS.of(df.sparkSession)
    if not exceeds_row_count(lookup, limit):
        return df.join(F.broadcast(lookup), on, how)
    hot_groups = (
        _find_skewed_groups(df, _key_hash_sql(keys))
        .orderBy(F.desc("count"))
        .take(min(limit, MAX_COLLECTED_GROUPS))
    )
    is_hot = in_groups_predicate(_key_hash_sql(keys), hot_groups)
    if is_hot is None:
        return df.join(lookup, on, how)
    hot_joined = df.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), on, how)
    return hot_joined.unionByName(df.filter(~is_hot).join(lookup, on, how))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _find_skewed_groups(df: DataFrame, key_expr: str) -> DataFrame:
    group_counts = df.groupBy(F.expr(f"{key_expr} AS key")).count()
    return group_counts.filter(
        f"key IS NOT NULL AND count > {MAX_GROUP_ROWS.of(df.sparkSession)}"
    )


def in_groups_predicate(key_expr: str, groups: list[Row]) -> Column | None:
    """Build an IN predicate matching the bigint ``key_expr`` against the keys of ``groups``; None if it is empty."""
    return (
        F.expr(f"{key_expr} IN ({', '.join(str(group.key) for group in groups)})")
        if groups
        else None
    )
