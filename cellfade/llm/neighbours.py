"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Queries probe leaves in best-bin-first
order. The probe count is calibrated by running an exact search for a sample of queries and adding probes until the
target recall is reached. Blocks of queries are then joined with blocks of each leaf's vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.llm.kmeans_tree import KMeansTree
from cellfade.workspace import materialize

_CANDIDATES_SCHEMA = (
    "query_id long, found array<struct<loss: double, vec_id: long, leaf: int>>"
)
_SAMPLE_ROWS_PER_LEAF = 16
_LISTS_PER_MERGE = 1024


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. ``sample_values`` caps training rows times dimensions; ``block_rows`` roughly caps block size."""

    branching: int = 32
    sample_values: int = 4_000_000
    block_rows: int = 512
    seed: int = 0


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``k`` neighbours at a target ``recall``, measured on up to ``calibration_queries`` queries."""

    k: int = 20
    recall: float = 0.95
    calibration_queries: int = 256


class VectorIndex(NamedTuple):
    """A k-means tree, the indexed ``vectors`` with their ``leaf``, and the vector count of each non-empty leaf."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: dict[int, int]
    block_rows: int


def build_index(
    embeddings: DataFrame, config: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Index each valid row's ``embedding`` by ``vec_id``. Other columns are ignored.

    A row is dropped if its id is null, or its vector is null, zero, has a null or non-finite component, or does not
    have the most common dimension. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    most_common_size = (
        valid_vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    n_dimensions, n_vectors = most_common_size or (1, 0)
    vectors = materialize(_deduplicate_vectors(valid_vectors, n_dimensions))

    sample = _to_matrix(
        _sample_vectors(vectors, max(config.sample_values // n_dimensions, 1))[
            "vector"
        ],
        n_dimensions,
    )
    n_leaves = min(math.isqrt(n_vectors), len(sample) // _SAMPLE_ROWS_PER_LEAF)
    tree = KMeansTree.fit(
        sample if n_vectors else np.zeros((1, 1)),
        config.branching,
        n_leaves,
        config.seed,
    )

    indexed = materialize(
        vectors.mapInArrow(
            partial(_assign_leaves, tree=tree),
            "vec_id long, vector array<double>, leaf int",
        )
    )
    return VectorIndex(
        tree,
        indexed,
        dict(indexed.groupBy("leaf").count().collect()),
        config.block_rows,
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each neighbour, breaking ties by lowest id.

    ``queries`` are filtered and deduplicated as in ``build_index``, and never match their own id. Scores are exact inner
    products in double precision. Each query gets ``config.k`` rows, or all other vectors if there are fewer.
    """
    queries = materialize(
        _deduplicate_vectors(
            _filter_valid_vectors(queries), index.tree.centres.shape[1]
        )
    )
    route = partial(
        _route_queries,
        tree=index.tree,
        leaf_sizes=index.leaf_sizes,
        n_visits=calibrate_n_probes(index, queries, config),
        n_vectors=config.k + 1,
        block_rows=index.block_rows,
    )
    probes = queries.mapInArrow(
        route, "leaf int, block long, query_ids array<long>, query_values array<double>"
    )
    # Force a sort-merge join: Spark estimates the size of the probes from the input queries and might broadcast them.
    block_pairs = probes.hint("merge").join(
        _build_leaf_blocks(index), ["leaf", "block"]
    )
    n_blocks = sum(-(-size // index.block_rows) for size in index.leaf_sizes.values())
    top_k = _merge_top_k(
        block_pairs.mapInArrow(partial(_search_blocks, k=config.k), _CANDIDATES_SCHEMA),
        config.k,
        n_blocks,
    )
    ranked = top_k.select("query_id", F.posexplode("found"))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.loss AS score"
    )


def calibrate_n_probes(
    index: VectorIndex, queries: DataFrame, config: SearchConfig
) -> int:
    """Return the fewest leaf probes that reach the target recall on a query sample, measured against exact search."""
    sample = _sample_vectors(queries, config.calibration_queries)
    if not sample.num_rows:
        return 1
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample["vector"], index.tree.centres.shape[1])
    exact_candidates = index.vectors.mapInArrow(
        partial(_search_brute_force, query_ids=ids, queries=vectors, k=config.k),
        _CANDIDATES_SCHEMA,
    )
    ground_truth = dict(
        _merge_top_k(
            exact_candidates,
            config.k,
            sum(index.leaf_sizes.values()) // index.block_rows,
        ).collect()
    )

    neighbour_leaves = [
        [neighbour.leaf for neighbour in ground_truth.get(query_id, [])]
        for query_id in ids.tolist()
    ]
    traversals = [index.tree.best_bins_first(vector) for vector in vectors]
    target_hits = min(config.recall, 1) * sum(map(len, neighbour_leaves))
    n_hits = 0
    n_probes = 0
    while n_hits < target_hits:
        n_hits += sum(
            leaves.count(next(traversal))
            for leaves, traversal in zip(neighbour_leaves, traversals)
        )
        n_probes += 1
    return n_probes


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, n_dimensions: int) -> DataFrame:
    return (
        vectors.filter(F.size("vector") == n_dimensions)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _sample_vectors(vectors: DataFrame, n_rows: int) -> pa.Table:
    """Sample the rows with the smallest id hashes. Only ids are sorted, and only the sampled ids are broadcast."""
    sampled_ids = vectors.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(n_rows)
    return vectors.join(F.broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _build_leaf_blocks(index: VectorIndex) -> DataFrame:
    """Hash-partition each leaf into blocks of up to about ``block_rows`` vectors, with ``members`` sorted by id."""
    columns = {"leaf": list(index.leaf_sizes), "size": list(index.leaf_sizes.values())}
    leaf_sizes = pa.table(columns, pa.schema({"leaf": "int32", "size": "int64"}))
    with_sizes = index.vectors.join(
        F.broadcast(index.vectors.sparkSession.createDataFrame(leaf_sizes)), "leaf"
    )
    block = F.pmod(
        F.xxhash64("vec_id"), F.ceil(F.col("size") / index.block_rows)
    ).alias("block")
    return with_sizes.groupBy("leaf", block).agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("members")
    )


def _merge_top_k(candidates: DataFrame, k: int, n_lists: int) -> DataFrame:
    """Merge up to ``n_lists`` lists per query into its top ``k``, using tree aggregation to keep each merge small."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias(
        "found"
    )
    while (n_lists := -(-n_lists // _LISTS_PER_MERGE)) > 1:
        candidates = candidates.groupBy(
            "query_id", F.pmod(F.xxhash64("found.vec_id"), F.lit(n_lists))
        ).agg(top_k)
    return candidates.groupBy("query_id").agg(top_k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, n_dimensions)


def _assign_leaves(
    batches: Iterator[pa.RecordBatch], tree: KMeansTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = tree.leaves_of(_to_matrix(batch["vector"], tree.centres.shape[1]))
        yield batch.append_column("leaf", pa.array(leaves))


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tree: KMeansTree,
    leaf_sizes: dict[int, int],
    n_visits: int,
    n_vectors: int,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Route chunks of queries to every block of the leaves they probe.

    Each query probes ``n_visits`` leaves, and more if needed to cover at least ``n_vectors`` vectors.
    """
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["vector"], tree.centres.shape[1])
        queries_by_leaf = {leaf: [] for leaf in leaf_sizes}
        for query_idx, vector in enumerate(vectors):
            n_candidates = 0
            for probe_idx, leaf in enumerate(tree.best_bins_first(vector)):
                if probe_idx >= n_visits and n_candidates >= n_vectors:
                    break
                if leaf in queries_by_leaf:
                    queries_by_leaf[leaf].append(query_idx)
                    n_candidates += leaf_sizes[leaf]
        for leaf, query_indices in queries_by_leaf.items():
            for start in range(0, len(query_indices), block_rows):
                chunk = query_indices[start : start + block_rows]
                payload = {
                    "query_ids": pa.array([ids[chunk]]),
                    "query_values": pa.array([vectors[chunk].ravel()]),
                }
                for block in range(-(-leaf_sizes[leaf] // block_rows)):
                    yield pa.record_batch(
                        {
                            "leaf": pa.array([leaf], pa.int32()),
                            "block": [block],
                            **payload,
                        }
                    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for leaf, ids, values, members in zip(
            *batch.select(["leaf", "query_ids", "query_values", "members"]).columns
        ):
            query_ids = ids.values.to_numpy()
            queries = values.values.to_numpy().reshape(len(query_ids), -1)
            block = pa.RecordBatch.from_struct_array(members.values)
            yield _find_block_top_k(
                query_ids,
                queries,
                block.append_column("leaf", pa.repeat(leaf, block.num_rows)),
                k,
            )


def _search_brute_force(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _find_block_top_k(query_ids, queries, batch.sort_by("vec_id"), k)


def _find_block_top_k(
    query_ids: np.ndarray, queries: np.ndarray, block: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` candidates in ``block``, which must be sorted by id.

    The result follows ``_CANDIDATES_SCHEMA``. ``loss`` is the negated score, so the best candidate sorts first.
    """
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block["vector"], queries.shape[1])
    # Matmul rounding depends on position. Identical vectors must tie, so deduplicate them first and rescore the top k.
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, unique_indices, inverse_indices = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    scores = np.nan_to_num(queries @ vectors[unique_indices].T, copy=False)[
        :, inverse_indices
    ]
    is_not_self = query_ids[:, np.newaxis] != ids
    scores[~is_not_self] = -np.inf

    kth = max(len(ids) - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    is_above = scores > threshold
    is_tied = scores == threshold
    is_top_k = is_not_self & (
        is_above
        | is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )
    rows, columns = np.nonzero(is_top_k)
    candidate_fields = [
        -(queries[rows] * vectors[columns]).sum(axis=1),
        ids[columns],
        block["leaf"].take(columns),
    ]
    offsets = np.append(0, is_top_k.sum(axis=1).cumsum())
    candidates = pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(candidate_fields, ["loss", "vec_id", "leaf"]),
    )
    return pa.record_batch({"query_id": query_ids, "found": candidates})
