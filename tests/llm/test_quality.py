"""Test quality metrics against a pure-Python reference, and boilerplate removal on synthetic hosts."""

from collections import Counter

from cellfade.llm import queries
from cellfade.llm.quality import QualityRules, assess_quality
from tests.helpers import assert_same_rows
from tests.llm.helpers import documents, edge_case_rows, prose, split_words

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id, text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeats > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    repeated = prose(25, 1)
    texts = [
        "a a a",
        "a a a a",
        "a b c d a b c",
        "x\n\nx\n \n \nx\r\nx",
        "<#*$%&|> a&b",
        prose(49, 2),
        prose(50, 3),
    ]
    texts += [
        f"{repeated} {prose(50, 4)} {repeated}",
        f"{repeated} {prose(49, 4)} {repeated}",
        "ha " * 30_000,
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    result = assess_quality(documents(spark, rows)).collect()
    assert_same_rows(
        [row[: len(BASE_COLUMNS)] for row in result],
        [expected_metrics(*row[:2]) for row in rows],
    )
    assert all(row.kept != row.base_failed for row in result)
    assert sorted(row.text for row in result) == sorted(row[1] or "" for row in rows)


def test_metrics_match_reference_on_sample_documents_without_python_udfs(
    spark, sample_tables
):
    rows = (
        spark.read.parquet(f"{sample_tables.folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    quality_df = sample_tables.run(queries.quality_verdicts)
    assert_same_rows(
        quality_df.select(BASE_COLUMNS), [expected_metrics(*row) for row in rows]
    )
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_line_frequency_counts_distinct_documents_per_host(spark, tight_limits):
    banner = prose(45, 99).replace("ß", "s")
    rows = [
        (n, f"{prose(60, n)}\n---\nPosted {n} days ago{'!' * n}\n{banner}", None)
        for n in range(4)
    ]
    rows += [
        (10, f"{banner.title()}\n{prose(20, 10)}", None),
        (11, f"{banner}\n{prose(20, 11)}", "other"),
    ]
    rows += [(12, f"{prose(60, 12)}" + "\nthanks" * 5, None)] * 4
    result = assess_quality(
        documents(spark, rows), QualityRules(max_line_documents=3)
    ).collect()
    by_id = {row.doc_id: row for row in result}

    assert len(result) == len(rows)
    for n in range(4):
        assert (by_id[n].text, by_id[n].n_removed_words, by_id[n].kept) == (
            f"{prose(60, n)}\n---",
            49,
            True,
        )
    assert (by_id[10].base_failed, by_id[10].depleted, by_id[10].kept) == (
        False,
        True,
        False,
    )
    assert (by_id[11].n_removed_lines, by_id[11].kept, by_id[12].n_removed_lines) == (
        0,
        True,
        0,
    )


def test_small_host_uses_relative_frequency_threshold(spark):
    rows = [
        (n, f"{prose(5, n)}\nmenu" if n < 5 else prose(5, n), "large")
        for n in range(100)
    ]
    rows += [
        (n, f"{prose(5, n)}\nmenu" if n < 105 else prose(5, n), "small")
        for n in range(100, 199)
    ]
    cleaned = (
        assess_quality(documents(spark, rows)).where("n_removed_lines > 0").collect()
    )
    assert sorted(row.doc_id for row in cleaned) == [100, 101, 102, 103, 104]


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
