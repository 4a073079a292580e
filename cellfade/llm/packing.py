"""Best-fit bin packing of token chunks into training sequences, in bulk-synchronous passes over the whole corpus.

A chunk longer than half a sequence starts its own sequence. The remaining chunks are placed in passes:

1. Open as many empty sequences as the pending chunks provably need beyond the existing gaps (unused capacity).
2. Sort gaps and chunks together by descending size, across partitions.
3. Assign each chunk to the smallest gap that fits it. When chunks compete for a gap, the longest gets it and the
   others move on to the next larger gaps.
4. Subtract the assigned chunks from each gap. Unassigned chunks carry over to the next pass.

The number of passes depends on how many chunks fit in a sequence and is nearly independent of corpus size.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.workspace import materialize

# Entries of the same size are salted into buckets so that a skewed size is ranked by many tasks. These limits roughly
# cap the number of buckets beyond one per size, and keep each bucket large enough to justify the task overhead.
_MAX_EXTRA_BUCKETS = 8192
_MIN_BUCKET_ROWS = 128


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset``. Sequences are filled contiguously from 0.

    Every row is placed, including duplicates, and existing columns with those names are replaced. A length that is null
    or not between 1 and ``capacity`` raises an error. Chunks of equal length are interchangeable: which of them share a
    sequence may depend on input partitioning, but the number of sequences does not.
    """
    length = F.col("length")
    size = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"A length must be 1 to {capacity}")
    )
    with_ids = chunks.select(
        F.monotonically_increasing_id(), size.cast("int"), F.struct("*")
    )
    items = materialize(with_ids.toDF("id", "size", "row"))
    # Sequences started by a long chunk get even ids, and sequences opened empty get odd ids.
    long_chunks = items.filter(F.col("size") * 2 > capacity).select(
        "id", "size", (F.col("id") * 2).alias("sequence_id")
    )
    pending = items.filter(F.col("size") * 2 <= capacity).select(
        "id", "size", F.lit(False).alias("is_gap")
    )
    entries = pending.union(
        long_chunks.select("sequence_id", capacity - F.col("size"), F.lit(True))
    )

    assignments, n_opened = [long_chunks], 0
    while True:
        chunk_counts, gap_counts = _count_by_size(entries, capacity)
        if not chunk_counts.any():
            break
        n_new = _min_additional_sequences(chunk_counts, gap_counts)
        gap_counts[capacity] += n_new
        new_sequences = chunks.sparkSession.range(n_opened, n_opened + n_new)
        n_opened += n_new
        entries = entries.union(
            new_sequences.select(F.col("id") * 2 + 1, F.lit(capacity), F.lit(True))
        )
        pass_result = materialize(_run_packing_pass(entries, chunk_counts, gap_counts))
        assignments.append(
            pass_result.select(F.inline("received"), F.col("id").alias("sequence_id"))
        )
        entries = pass_result.drop("received")

    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    offset = F.sum("size").over(sequence_window) - F.col("size")
    placements = reduce(DataFrame.union, assignments).select(
        "id", "sequence_id", offset.alias("offset")
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return items.join(placements, "id").select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training rows with ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _count_by_size(entries: DataFrame, capacity: int) -> np.ndarray:
    """Return histograms of chunk sizes and gap sizes, each indexed from 0 to ``capacity``."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in entries.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _min_additional_sequences(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on new sequences needed: a gap fits at most ``gap // size`` chunks of ``size`` or longer."""
    gap_sizes = np.arange(len(gap_counts))
    lower_bound = 0
    for size in np.flatnonzero(chunk_counts):
        chunks_per_gap = gap_sizes // size
        n_overflow = chunk_counts[size:].sum() - chunks_per_gap @ gap_counts
        lower_bound = max(lower_bound, int(-(-n_overflow // chunks_per_gap[-1])))
    return lower_bound


def _run_packing_pass(
    entries: DataFrame, chunk_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Run one packing pass and return the updated entries, with each gap's assigned chunks in ``received``.

    Best-fit decreasing is equivalent to scanning the sorted entries, pushing gaps onto a stack and popping one for each
    chunk. The stack height is a prefix sum, and a chunk pops the last gap pushed at its own height. No actual stack is
    needed: at each height, gaps and chunks alternate, with at most two entries of each size.
    """
    sizes = np.flatnonzero(chunk_counts)
    min_chunk_size = int(sizes[0])
    max_chunk_size = int(sizes[-1])
    split_entries = _split_gaps(
        entries.filter(F.col("size") >= min_chunk_size), max_chunk_size
    )
    with_heights = _with_stack_height(
        split_entries, _assign_bucket(chunk_counts, gap_counts, max_chunk_size)
    )

    is_gap = F.col("is_gap")
    height_window = Window.partitionBy("height").orderBy(
        F.desc("size"), F.desc("is_gap")
    )
    matched = with_heights.withColumn(
        "gap", F.when(is_gap, F.col("id")).otherwise(F.lag("id").over(height_window))
    )
    is_assigned = ~is_gap & F.col("gap").isNotNull()
    return (
        matched.groupBy(
            F.coalesce("gap", "id").alias("owner"),
            F.col("gap").isNotNull().alias("owner_is_gap"),
        )
        .agg(
            F.sum(F.when(is_assigned, -F.col("size")).otherwise(F.col("size")))
            .cast("int")
            .alias("left"),
            F.collect_list(F.when(is_assigned, F.struct("id", "size"))).alias(
                "received"
            ),
        )
        .selectExpr("owner AS id", "left AS size", "owner_is_gap AS is_gap", "received")
    )


def _split_gaps(entries: DataFrame, max_chunk_size: int) -> DataFrame:
    """Split each gap that fits several chunks of ``max_chunk_size`` into that many gaps, to fill it in fewer passes."""
    n_extra = F.when(
        F.col("is_gap"),
        F.greatest(F.expr(f"int(size div {max_chunk_size})") - 1, F.lit(0)),
    ).otherwise(0)
    split_sizes = F.array_append(
        F.array_repeat(F.lit(max_chunk_size), n_extra),
        F.col("size") - n_extra * max_chunk_size,
    )
    return entries.select("id", F.explode(split_sizes).alias("size"), "is_gap")


def _assign_bucket(
    chunk_counts: np.ndarray, gap_counts: np.ndarray, max_chunk_size: int
) -> Column:
    """Return a salt that hashes the entries of each size, after ``_split_gaps``, into buckets of bounded size."""
    gap_sizes = np.arange(len(gap_counts))
    n_extra = np.maximum(gap_sizes // max_chunk_size - 1, 0)
    entry_counts = chunk_counts + np.bincount(
        gap_sizes - n_extra * max_chunk_size, gap_counts, len(gap_sizes)
    )
    entry_counts[max_chunk_size] += n_extra @ gap_counts
    n_buckets = (
        entry_counts // max(_MIN_BUCKET_ROWS, entry_counts.sum() / _MAX_EXTRA_BUCKETS)
        + 1
    )
    return F.pmod(
        F.xxhash64("id"),
        F.expr(f"array({', '.join(map(str, n_buckets.astype(int)))})[size]"),
    )


def _with_stack_height(entries: DataFrame, bucket: Column) -> DataFrame:
    """Add the stack ``height``, measured after the push for a gap and before the pop for a chunk."""
    keys = ["size", "is_gap", "cell"]
    sort_order = [F.desc(key) for key in keys]
    entries = entries.withColumn("cell", bucket)
    height_delta = F.when(F.col("is_gap"), F.col("count")).otherwise(-F.col("count"))
    base_height = F.sum(height_delta).over(Window.orderBy(*sort_order)) - height_delta
    # Safe to broadcast: the capacity and ``_MAX_EXTRA_BUCKETS`` bound the bucket count, regardless of corpus size.
    bucket_offsets = F.broadcast(
        entries.groupBy(*keys).count().select(*keys, base_height.alias("base"))
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
    ranked = entries.repartitionByRange(*sort_order).withColumn("rank", rank)
    height = F.col("base") + F.when(F.col("is_gap"), F.col("rank")).otherwise(
        1 - F.col("rank")
    )
    return ranked.join(bucket_offsets, keys).select(
        "id", "size", "is_gap", height.alias("height")
    )
