"""Test source mixing targets against a pure-Python reference and check sampling probabilities."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellfade.llm import queries
from cellfade.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from tests.helpers import assert_same_rows
from tests.llm.helpers import documents, edge_case_rows, prose, split_words


def expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if rate * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_follows_recipe(plan, rows) -> None:
    expected_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source) for row in plan], expected_sizes
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = Counter(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in by_source.items()
        }
    )
    for source, target in expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(min(copies) + 1, 3) and all(
            row.taken == row.copies * row.size for row in source_rows
        )


def test_mix_plan_matches_reference_on_sample_documents(spark, sample_tables):
    documents_df = spark.read.parquet(
        f"{sample_tables.folder}/documents.parquet"
    ).select("doc_id", "text", "source")
    assert_follows_recipe(
        sample_tables.run(queries.source_mix).collect(), documents_df.collect()
    )


def test_plan_is_independent_of_partitioning_with_edge_cases_and_skew(
    spark, tight_limits
):
    rows = [
        *edge_case_rows(),
        (1, None, "wordless"),
        (2, "x y", "～"),
        (3, prose(9000, 3), "😀"),
        (4, "x", "Z"),
    ]
    rows += [(n, prose(20 + n % 90, n), "hot") for n in range(10, 400)] + [
        (5, "the same again", "hot")
    ] * 100
    plan = plan_mix(documents(spark, rows), queries.MIX_CONFIG).collect()
    assert_follows_recipe(plan, rows)
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1]).repartition(3), queries.MIX_CONFIG), plan
    )


def test_samples_documents_in_proportion_to_quality(spark):
    quality = F.expr(
        "CASE doc_id % 4 WHEN 0 THEN 3 WHEN 1 THEN 1 WHEN 2 THEN double('NaN') END"
    )
    config = MixConfig(named_weights({"a": 1}), share=0.05, quality=quality)
    plan_df = plan_mix(
        documents(spark, [(n, "word", "a") for n in range(12_000)]), config
    )
    counts = Counter(row.doc_id % 4 for row in plan_df.filter("copies = 1").collect())
    assert (
        set(counts) == {0, 1}
        and counts.total() == 600
        and 2.3 < counts[0] / counts[1] < 3.5
    )


def test_upsampling_duplicates_entire_rows(spark):
    rows = [
        (1, "a b", "small"),
        (None, "c", "small"),
        (3, prose(30_000, 1), "unwanted"),
        *[(4, "d", None)] * 700,
    ]
    mixed_df = mix_sources(
        documents(spark, rows),
        MixConfig(named_weights({"small": 5, "unwanted": 0}, default=1)),
    )
    assert_same_rows(
        mixed_df, documents(spark, [row for row in rows if row[0] != 3] * 3)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(documents(spark, rows), queries.MIX_CONFIG).isEmpty()
