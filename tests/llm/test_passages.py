"""Test passage deduplication against a brute-force comparison of all 50-word windows."""

import random

import numpy as np

from cellfade.llm import passages, queries
from cellfade.llm.passages import (
    chunk_text,
    compute_gear_hashes,
    remove_repeated_passages,
    deduplicate_passages,
)
from tests.helpers import assert_same_rows
from tests.llm.helpers import documents, edge_case_rows, prose, split_words


def repeated_words(rows) -> set[tuple[int, int]]:
    """Return (doc_id, word position) for every word in a window that duplicates an earlier one."""
    seen_hashes, repeated = set(), set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        for start in range(len(words) - 49):
            window_hash = hash(tuple(words[start : start + 50]))
            if window_hash in seen_hashes:
                repeated.update((doc_id, pos) for pos in range(start, start + 50))
            seen_hashes.add(window_hash)
    return repeated


def removed_words(trimmed_rows, input_rows) -> set[tuple[int, int]]:
    """Return (doc_id, word position) for every removed word, asserting that spans match the output text and counts."""
    texts, removed = dict(input_rows), set()
    assert len(trimmed_rows) == len(input_rows)
    for row in trimmed_rows:
        text = texts[row.doc_id]
        spans = [
            range(
                len(split_words(text[: span.start])),
                len(split_words(text[: span.stop])),
            )
            for span in row.removed
        ]
        positions = {pos for span in spans for pos in span}
        assert split_words(row.text) == [
            word for pos, word in enumerate(split_words(text)) if pos not in positions
        ]
        assert row.n_removed_words == len(positions) and all(
            span.first_seen_in <= row.doc_id for span in row.removed
        )
        removed |= {(row.doc_id, pos) for pos in positions}
    return removed


def test_gear_hashes_match_sequential_rolling_hash():
    data = prose(100, 1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(passages._GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    head, tail = prose(500, 1), prose(500, 2)
    before, after = (
        set(chunk_text(text.encode())[1])
        for text in (f"{head} {tail}", f"new {head} some more\n{tail}")
    )
    assert len(before) > 100 and len(before - after) <= 6


def test_removes_repeated_passages_at_exact_word_boundaries_and_keeps_first_occurrence(
    spark, tight_limits
):
    rows = []
    for n in range(150):
        passage = prose(48 + n % 6, n)
        rewrapped = passage.replace(" ", "\n  ", 9)
        rows += [(n, f"{prose(n, 1000 + n)} {passage} {prose(30, 2000 + n)}")]
        rows += [
            (500 + n, f"{prose(n % 7, 3000 + n)} {rewrapped} {prose(n % 11, 4000 + n)}")
        ]
    rows += [
        (
            1000 + n,
            f"{prose(9, 5000 + n)} {n} {prose(120, 77_777)} {n} {prose(9, 6000 + n)}",
        )
        for n in range(100)
    ]
    rows += [
        (2000, f"{prose(60, 7000)} once more {prose(60, 7000)}"),
        (2001, rows[-1][1]),
        (2002, rows[8][1]),
    ]
    assert removed_words(
        remove_repeated_passages(documents(spark, rows)).collect(), rows
    ) == repeated_words(rows)


def test_removes_repeated_passage_when_its_fragments_occur_earlier(spark):
    words = split_words(prose(70, 1))
    rows = [
        (1, " ".join(words[:48])),
        (2, " ".join(words[22:])),
        *((n, " ".join(words)) for n in (3, 4, 5)),
    ]
    trimmed = remove_repeated_passages(documents(spark, rows)).collect()
    removals = {
        row.doc_id: (row.n_removed_words, row.removed[0].first_seen_in)
        for row in trimmed
        if row.removed
    }
    assert removals == {4: (70, 3), 5: (70, 3)}


def test_removes_all_repeated_windows_in_common_lines_near_duplicates_and_periodic_text(
    spark, tight_limits
):
    rng = random.Random(1)
    lines = [prose(12, n) for n in range(4)]
    texts = [*lines, *("\n".join(rng.choices(lines, k=12)) for _ in range(40))]
    for words in (split_words(prose(300, 10)), rng.choices("abc", k=300)):
        for _ in range(40):
            words.insert(rng.randrange(len(words)), rng.choice("xyz"))
            texts.append(" ".join(words[rng.randrange(20) :]))
    texts += [
        f"{prose(period, 20 + period)} " * (size // period)
        for period in range(1, 30)
        for size in (45, 200)
    ]
    rows = list(enumerate(texts))
    assert removed_words(
        remove_repeated_passages(documents(spark, rows)).collect(), rows
    ) == repeated_words(rows)


def test_edge_case_rows_without_repeats_are_unchanged(spark):
    edge_case_df = documents(spark, edge_case_rows())
    assert_same_rows(deduplicate_passages(edge_case_df), edge_case_df)
    assert deduplicate_passages(documents(spark, [])).isEmpty()


def test_drops_fully_duplicated_documents_and_trims_long_repetitions(spark):
    text = prose(200, 1)
    rows = [(1, text), (2, text), (None, text), (3, "ha " * 9000)]
    text_by_id = {
        row.doc_id: row.text
        for row in deduplicate_passages(documents(spark, rows)).collect()
    }
    assert (
        set(text_by_id) == {1, 3}
        and text_by_id[1] == text
        and 0 < len(split_words(text_by_id[3])) < 100
    )


def test_removed_words_match_reference_on_sample_documents(spark, sample_tables):
    rows = (
        spark.read.parquet(f"{sample_tables.folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    removed = removed_words(
        sample_tables.run(queries.deduplicated_passages).collect(), rows
    )
    assert removed == repeated_words(rows)
