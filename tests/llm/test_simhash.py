"""Test SimHash fingerprints and near-duplicate groups against a pure-Python all-pairs reference."""

import random
import re

import pytest
import xxhash

from cellfade.llm import queries
from cellfade.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, table
from tests.llm.helpers import documents, edge_case_rows, prose, split_words


def expected_fingerprint(text) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints, max_distance: int) -> dict[int, set[int]]:
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in groups:
        for right in groups:
            if (
                groups[left] is not groups[right]
                and ((left ^ right) % 2**64).bit_count() <= max_distance
            ):
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_groups(rows) -> list[tuple]:
    doc_fingerprints = [(row[0], expected_fingerprint(row[1])) for row in rows]
    groups = group_by_hamming_distance(
        [fingerprint for _, fingerprint in doc_fingerprints], 3
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                n
                for n, other in doc_fingerprints
                if n is not None and other in groups[fingerprint]
            ),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize(
    "settings",
    [SimHashConfig(slice_rows=4), SimHashConfig(max_distance=4, n_segments=3)],
)
def test_clusters_match_reference_with_skewed_buckets_and_long_chains(
    spark, tight_limits, settings
):
    rng, fingerprints = random.Random(1), set()
    for _ in range(6):
        centre = current = rng.getrandbits(64)
        for _ in range(50):
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
            fingerprints |= {
                current,
                centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4)),
            }
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]
    clusters_df = cluster_fingerprints(
        table(spark, "fingerprint long", [(value,) for value in signed]), settings
    )
    groups = group_by_hamming_distance(signed, settings.max_distance)
    assert_same_rows(
        clusters_df,
        [(value, min(group)) for value, group in groups.items() if value != min(group)],
    )


def test_groups_match_reference_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (1, "One"),
        (2, "one  TWO"),
        (3, "ONE\ntwo"),
        (4, "a b c d"),
        (5, "É"),
        (6, "é"),
    ]
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert_same_rows(
        [(row[0], row[1] % 2**64, row[2]) for row in actual], expected_groups(rows)
    )


def test_groups_match_reference_on_sample_documents(spark, sample_tables):
    rows = (
        spark.read.parquet(f"{sample_tables.folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    ]
    assert_same_rows(sample_tables.run(queries.near_duplicate_groups), expected)


def test_deduplication_keeps_one_row_per_group(spark, tight_limits):
    text = prose(3000, 1)
    expected = [
        (2, text),
        (7, prose(50, 7)),
        (7, prose(50, 8)),
        (8, None),
        (None, prose(50, 9)),
    ]
    duplicates = [
        (2, text),
        (3, f"{text} end"),
        (None, text),
        (9, ""),
        *((n, text) for n in range(10, 70)),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
