"""Test k-means tree nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from cellfade.llm import neighbours, queries
from cellfade.llm.kmeans_tree import KMeansTree
from cellfade.llm.neighbours import (
    IndexConfig,
    SearchConfig,
    build_index,
    calibrate_n_probes,
    find_nearest_neighbours,
)
from tests.helpers import assert_same_rows, table
from tests.llm.helpers import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: math.fsum(np.multiply(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        nearest_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_search_meets_recall_target_with_exact_scores_on_sample_embeddings(
    spark, sample_tables
):
    embeddings_df = spark.read.parquet(f"{sample_tables.folder}/embeddings.parquet")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    actual = sample_tables.run(queries.nearest_neighbours).collect()
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        row.score
        == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in actual
    )


def test_clustered_unnormalized_vectors_need_few_probes_and_calibrated_recall_generalizes(
    spark,
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + 0.2 * rng.normal(
        size=(3000, 16)
    )
    vectors = dict(enumerate((points * rng.uniform(0.5, 1.5, (3000, 1))).tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(
        embeddings_df, IndexConfig(branching=4, sample_values=16_000, block_rows=32)
    )
    search_config = SearchConfig(k=10, calibration_queries=60)

    assert sum(index.leaf_sizes.values()) == 3000
    assert (
        calibrate_n_probes(index, index.vectors, search_config)
        < len(index.leaf_sizes) / 3
    )
    actual = find_nearest_neighbours(
        index, embeddings_df.filter("vec_id % 20 = 0"), search_config
    ).collect()
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 3000, 20), 10)) >= 0.9
    )


def test_breaks_ties_by_lowest_id_across_blocks_and_merge_levels(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_LISTS_PER_MERGE", 4)
    rng = np.random.default_rng(2)
    shared_vector = (3 * rng.normal(size=37)).tolist()
    vectors = {
        vec_id: shared_vector if vec_id % 3 == 0 else rng.normal(size=37).tolist()
        for vec_id in range(450)
    }
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df, IndexConfig(block_rows=13))
    neighbours_df = find_nearest_neighbours(
        index, embeddings_df.filter("vec_id < 4"), SearchConfig(recall=1)
    )
    assert_same_rows(neighbours_df, brute_force_neighbours(vectors, range(4), 20))


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid = {1: [1.0, 0.0], 2: [0.5, 0.5], 3: [-1.0, 0.0]}
    invalid = {
        4: None,
        5: [0.0, -0.0],
        6: [1.0, None],
        7: [math.nan, 1.0],
        8: [math.inf, 1.0],
        9: [],
        10: [1.0] * 3,
    }
    df = embeddings(
        spark,
        [
            *valid.items(),
            *invalid.items(),
            (None, [1.0, 1.0]),
            (2, [0.5, 0.5]),
            (2, [0.1, 9.0]),
        ],
    )
    assert_same_rows(
        find_nearest_neighbours(build_index(df), df),
        brute_force_neighbours(valid, valid, 20),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert find_nearest_neighbours(
        build_index(embeddings(spark, rows)), embeddings(spark, rows)
    ).isEmpty()


def test_traversal_visits_every_leaf_once():
    points = np.random.default_rng(3).normal(size=(600, 5))
    tree = KMeansTree.fit(points, branching=3, n_leaves=30, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins_first(points[0])) == leaves and len(leaves) > 20
    assert set(tree.leaves_of(points)) <= set(leaves)
