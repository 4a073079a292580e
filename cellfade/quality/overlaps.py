"""Find groups of files that contain the same readings under different names.

Two files are linked if both have a clean reading for the same unit and timestamp. The files that share one such key
form a *file set* (the ``circle`` column). Links are never enumerated as pairs, since k copies of a file would produce
O(k^2) of them. Instead, groups are the connected components of the edges from each file to its set's minimum file
name, and links are counted with bitmaps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.operators.cleaning import clean
from cellfade.operators.components import connected_components
from cellfade.operators.series import SeriesSize, transform_by_series_size
from cellfade.operators.skew import join_group_stats, skew_aware_join
from cellfade.schema import SOURCE_FILE, TIME, UNIT
from cellfade.workspace import materialize

_WORD_BITS = 64
_CROWDS_PER_SHARD = 64


def file_groups(readings: DataFrame, crowd_size: int = _WORD_BITS) -> DataFrame:
    """Return each file's group (keyed by its minimum file name), group size and number of directly linked files."""
    file_sets = materialize(_distinct_file_sets(readings))
    components = connected_components(
        file_sets.select(SOURCE_FILE, "hub")
    ).withColumnRenamed("node", SOURCE_FILE)
    files = materialize(
        readings.select(SOURCE_FILE)
        .distinct()
        .join(components, SOURCE_FILE, "left")
        .select(SOURCE_FILE, F.coalesce("least", SOURCE_FILE).alias("group_file"))
        .orderBy("group_file", SOURCE_FILE)
        .withColumn("file_no", F.monotonically_increasing_id())
    )
    link_counts = _count_linked_files(file_sets.join(files, SOURCE_FILE), crowd_size)
    group_sizes = files.groupBy("group_file").agg(F.count("*").alias("group_size"))
    return (
        join_group_stats(files, group_sizes, ["group_file"], "group_size")
        .join(link_counts, "file_no", "left")
        .select(
            SOURCE_FILE,
            "group_file",
            "group_size",
            F.coalesce(F.col("n_reached") - 1, F.lit(0)).alias("n_linked"),
        )
    )


def _set_digest(column_name: str) -> Column:
    """Aggregate any number of distinct values into an order-independent 128-bit hash."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), column_name)).alias(half)
            for half in ("high", "low")
        )
    )


def _distinct_file_sets(readings: DataFrame) -> DataFrame:
    """Return the members of each distinct file set (``circle``), with its ``size`` and minimum file name (``hub``).

    Members are looked up through one representative (unit, timestamp) key per set.
    """

    def aggregate_file_sets(df: DataFrame, size: SeriesSize) -> DataFrame:
        aggregates = (
            _set_digest(SOURCE_FILE).alias("circle"),
            F.count("*").alias("size"),
            F.min(SOURCE_FILE).alias("hub"),
        )
        return (
            clean(df)
            .select(*size.piece, TIME, SOURCE_FILE)
            .distinct()
            .groupBy(*size.piece, TIME)
            .agg(*aggregates)
        )

    representative_keys = (
        transform_by_series_size(readings, aggregate_file_sets)
        .filter("size > 1")
        .groupBy("circle", "size", "hub")
        .agg(F.min(F.struct(UNIT, TIME)).alias("moment"))
        .select("circle", "size", "hub", "moment.*")
    )
    file_keys = clean(readings).select(UNIT, TIME, SOURCE_FILE)
    return (
        skew_aware_join(
            file_keys, materialize(representative_keys), [UNIT, TIME], "inner"
        )
        .drop(UNIT, TIME)
        .distinct()
    )


def _count_linked_files(memberships: DataFrame, crowd_size: int) -> DataFrame:
    """For each ``file_no``, count the files in the union of its file sets, including the file itself.

    Each file set is a sparse bitmap over file numbers, which are consecutive within a group. Files that belong to the
    same combination of sets larger than ``crowd_size`` form a cohort (the ``crowd`` column), and those large sets are
    unioned once per cohort. Each file then adds the bits from its small sets that are not in the cohort's bitmap.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("file_no") % _WORD_BITS).cast("int")
    )
    word_index = F.call_function("div", F.col("file_no"), F.lit(_WORD_BITS))
    bitmaps = memberships.groupBy("circle", word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )

    def union_bitmaps(words: DataFrame, group_key: str) -> DataFrame:
        return words.groupBy(group_key, "word").agg(F.bit_or("bits").alias("bits"))

    large_set_members = memberships.filter(F.col("size") > crowd_size).select(
        "file_no", "circle"
    )
    small_set_members = memberships.filter(F.col("size") <= crowd_size).select(
        "file_no", "circle"
    )
    file_bitmaps = union_bitmaps(small_set_members.join(bitmaps, "circle"), "file_no")
    if large_set_members.isEmpty():
        return file_bitmaps.groupBy("file_no").agg(
            F.sum(F.bit_count("bits")).alias("n_reached")
        )

    file_cohorts = materialize(
        large_set_members.groupBy("file_no").agg(_set_digest("circle").alias("crowd"))
    )
    cohort_sets = materialize(
        large_set_members.join(file_cohorts, "file_no")
        .select("crowd", "circle")
        .distinct()
    )
    cohort_bitmaps = materialize(
        union_bitmaps(_join_crowd_bitmaps(cohort_sets, bitmaps), "crowd")
    )
    cohort_totals = materialize(
        cohort_bitmaps.groupBy("crowd").agg(
            F.sum(F.bit_count("bits")).alias("n_reached")
        )
    )
    cohort_link_counts = skew_aware_join(
        file_cohorts, cohort_totals, ["crowd"], "inner"
    ).select("file_no", "n_reached")
    extra_bits = F.col("bits").bitwiseAND(
        F.bitwise_not(F.coalesce("shared_bits", F.lit(0)))
    )
    extra_link_counts = (
        file_bitmaps.join(file_cohorts, "file_no", "left")
        .join(
            cohort_bitmaps.withColumnRenamed("bits", "shared_bits"),
            ["crowd", "word"],
            "left",
        )
        .select("file_no", F.bit_count(extra_bits).alias("n_reached"))
    )
    return (
        cohort_link_counts.unionByName(extra_link_counts)
        .groupBy("file_no")
        .agg(F.sum("n_reached").alias("n_reached"))
    )


def _join_crowd_bitmaps(cohort_sets: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Join each cohort to its file sets' bitmaps, salting the cohorts into shards and replicating bitmaps per shard."""
    n_shards = F.ceil(F.count("*") / _CROWDS_PER_SHARD).alias("n_shares")
    shard_counts = materialize(cohort_sets.groupBy("circle").agg(n_shards))
    salted = join_group_stats(
        cohort_sets, shard_counts, ["circle"], "n_shares"
    ).withColumn("share", F.pmod(F.xxhash64("crowd"), "n_shares"))
    replicated = skew_aware_join(bitmaps, shard_counts, ["circle"], "inner")
    replicated = replicated.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    return salted.join(replicated, ["circle", "share"])
