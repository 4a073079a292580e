"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints differ in at most r bits, one of their m segments differs in at most r // m. Each segment is
therefore indexed in its own hash table. Each fingerprint probes the small Hamming ball around each of its segments, and
the candidates are verified on all 64 bits. The search has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.llm.corpus import (
    DOCUMENT_KEY,
    with_document_key,
    pick_representative_row,
    encode_utf8,
)
from cellfade.operators.components import connected_components, to_star_edges
from cellfade.operators.skew import join_group_stats
from cellfade.workspace import materialize

_SHINGLES_PER_BATCH = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate detection settings. ``n_segments`` and ``slice_rows`` affect performance only, not results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    n_segments: int = 2
    slice_rows: int = 256

    def __post_init__(self) -> None:
        if not 2 <= self.n_segments <= 64:
            raise ValueError("A fingerprint is split into 2 to 64 segments")


def fingerprint(text_col: str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the 64-bit SimHash of a text column as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Only ASCII letters are
    lowercased. Text shorter than a shingle is treated as one shingle, and text without words hashes to 0.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        width = min(config.shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        bit_votes = np.zeros(64, np.int64)
        for hashes in batched(
            map(xxhash.xxh64_digest, shingles, repeat(config.seed)), _SHINGLES_PER_BATCH
        ):
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
                -1, 64
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hashes
            )
        return np.packbits(bit_votes > 0).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(hash_text(data.as_py()) for data in texts), ">i8"
            ).astype(np.int64)
        )

    return simhash(encode_utf8(text_col))


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its near-duplicate group.

    Groups are the connected components of the near-duplicate graph. Null and empty texts have fingerprint 0 and so form
    one group. Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null. Other
    columns are ignored.
    """
    return _assign_duplicate_groups(documents, config).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicate_groups`` group: the one with the minimum ``doc_id``."""
    representative_keys = (
        _assign_duplicate_groups(documents, config)
        .filter(F.struct(*DOCUMENT_KEY) == F.col("first"))
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return (
        with_document_key(documents)
        .groupBy(*DOCUMENT_KEY)
        .agg(pick_representative_row())
        .join(representative_keys, DOCUMENT_KEY, "left_semi")
        .select("row.*")
    )


def cluster_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values, mapping each ``node`` to its connected component's minimum, ``least``.

    Probe matches are never exploded into separate rows: each task reduces them to one edge per fingerprint.
    """
    matches = F.expr(
        f"filter(members, member -> bit_count(member ^ fingerprint) <= {config.max_distance})"
    )
    # Force a sort-merge join: Spark estimates the probes' size from the table before explode and might broadcast them.
    probe_matches = (
        _generate_probes(fingerprints, config)
        .hint("merge")
        .join(_tables(fingerprints, config), "bucket")
        .select(
            "fingerprint",
            F.array_remove(matches, F.col("fingerprint")).alias("matches"),
        )
        .filter(F.size("matches") > 0)
    )
    return connected_components(
        materialize(
            probe_matches.mapInArrow(_build_spanning_edges, "node long, other long")
        )
    )


def _assign_duplicate_groups(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``fingerprint``, with its group's minimum id and minimum key (``first``)."""
    keyed_docs = with_document_key(
        documents,
        F.col("doc_id").cast("long"),
        fingerprint("text", config).alias("fingerprint"),
    )
    keyed_docs = materialize(keyed_docs.drop("row"))
    agg_exprs = [
        F.min("component_id").alias("component_id"),
        F.min("first").alias("first"),
        F.sum("n").alias("n"),
    ]
    singleton_defaults = {
        "component_id": F.col("doc_id"),
        "first": F.struct(*DOCUMENT_KEY),
    }
    fingerprint_stats = materialize(
        keyed_docs.withColumns({**singleton_defaults, "n": F.lit(1)})
        .groupBy("fingerprint")
        .agg(*agg_exprs)
    )

    components = cluster_fingerprints(
        fingerprint_stats.select("fingerprint"), config
    ).withColumnRenamed("node", "fingerprint")
    members = fingerprint_stats.join(components, "fingerprint", "left").withColumn(
        "least", F.coalesce("least", "fingerprint")
    )
    members = materialize(members)
    group_stats = (
        members.groupBy("least")
        .agg(*agg_exprs)
        .filter("n > 1")
        .withColumnRenamed("n", "n_in_group")
    )
    members_with_stats = join_group_stats(
        members.select("fingerprint", "least", "n"),
        group_stats,
        ["least"],
        "n_in_group",
    )
    keyed_docs = join_group_stats(
        keyed_docs,
        members_with_stats.filter(F.isnotnull("n_in_group")),
        ["fingerprint"],
        "n",
    )
    return keyed_docs.withColumns(
        {
            name: F.coalesce(name, default)
            for name, default in singleton_defaults.items()
        }
    )


def _segment_buckets(config: SimHashConfig) -> Iterator[tuple[Column, int]]:
    """Yield the bucket key expression and bit width of each fingerprint segment."""
    boundaries = [
        64 * index // config.n_segments for index in range(config.n_segments + 1)
    ]
    for index, (low, high) in enumerate(pairwise(boundaries)):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(
            (1 << high - low) - 1
        )
        yield value + (index << 32), high - low


def _tables(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Collect the ``members`` of each ``bucket``, salting oversized buckets to split them across several rows."""
    buckets = F.array(*(bucket for bucket, _ in _segment_buckets(config)))
    entries = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    oversized_buckets = (
        entries.groupBy("bucket").count().filter(F.col("count") > config.slice_rows)
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / config.slice_rows))
    salted_buckets = join_group_stats(
        entries, oversized_buckets, ["bucket"], "count"
    ).groupBy("bucket", salt)
    return salted_buckets.agg(F.collect_list("fingerprint").alias("members")).select(
        "bucket", "members"
    )


def _generate_probes(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Generate the buckets in each segment's Hamming ball. Each bucket pair is probed only from the larger key."""
    radius, remainder = divmod(config.max_distance, config.n_segments)
    hamming_balls = []
    for index, (bucket, width) in enumerate(_segment_buckets(config)):
        # Pigeonhole: if none of the first ``remainder + 1`` segments is within ``radius``, another is within ``radius - 1``.
        distances = range(radius + 1 if index <= remainder else radius)
        flip_masks = [
            sum(1 << bit for bit in bits)
            for n in distances
            for bits in combinations(range(width), n)
        ]
        if flip_masks:
            hamming_balls.append(
                F.struct(
                    bucket.alias("centre"),
                    F.lit(np.array(flip_masks, np.int64)).alias("flips"),
                )
            )
    return (
        fingerprints.select("fingerprint", F.inline(F.array(*hamming_balls)))
        .select("fingerprint", "centre", F.explode("flips").alias("flip"))
        .withColumn("bucket", F.col("centre").bitwiseXOR(F.col("flip")))
        .filter("bucket <= centre")
        .select("fingerprint", "bucket")
    )


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield to_star_edges(
            batch["fingerprint"].take(pc.list_parent_indices(batch["matches"])),
            batch["matches"].flatten(),
        )
