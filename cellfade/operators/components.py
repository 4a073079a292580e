"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.operators.skew import join_group_stats
from cellfade.settings import MAX_GROUP_ROWS
from cellfade.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``least``, the minimum node in its component. The minimum nodes themselves get no row.

    ``edges`` has two string or bigint columns. The number of steps grows with the logarithm of the longest path.
    """
    contracted = materialize(_contract_local_edges(edges.toDF("node", "other")))
    while not _is_star_forest(contracted):
        contracted = materialize(
            _contract_local_edges(_small_star(_large_star(contracted)))
        )
    return contracted.withColumnRenamed("other", "least")


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract the paths within each partition into stars, which saves most of the iterations.

    The edges are sorted first, so that a retried task splits them into the same chunks and finds the same stars.
    """
    contract = partial(
        _star_edge_batches, links_at_once=MAX_GROUP_ROWS.of(edges.sparkSession)
    )
    return (
        edges.sortWithinPartitions("other", "node")
        .mapInArrow(contract, edges.schema)
        .distinct()
    )


def _star_edge_batches(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= links_at_once:
            yield to_star_edges(*pa.concat_batches(chunk).columns)
            chunk, n_edges = [], 0
    if chunk:
        yield to_star_edges(*pa.concat_batches(chunk).columns)


def to_star_edges(src: pa.Array, dst: pa.Array) -> pa.RecordBatch:
    """Replace the edges with one from each ``node`` to ``other``, its component's minimum. For use inside a task."""
    endpoints = pa.concat_arrays([src, dst])
    nodes = endpoints.unique().sort()
    roots = pc.index_in(endpoints, nodes).to_numpy().astype(np.int64).reshape(2, -1)
    parent = np.arange(len(nodes))
    while roots.size:
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots = parent[roots]
        roots = roots[:, roots[0] != roots[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "other": nodes.take(parent[non_roots])}
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    nodes = edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least"), F.count("*").alias("degree")
    )
    return join_group_stats(edges, nodes, ["node"], "degree")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    new_edges = F.stack(F.lit(2), "node", "least", "other", "least").alias(
        "node", "other"
    )
    return _with_min_neighbour(edges).select(new_edges)
