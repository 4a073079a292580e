"""Quality checks for within-document repetition and per-host boilerplate lines, using built-in Spark functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    with_document_key,
    null_to_empty,
    words,
)
from cellfade.operators.skew import skew_aware_join
from cellfade.workspace import materialize

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's documents, or in
    more than ``max_line_share`` of them and at least ``min_line_documents``. A document fails the base rules if it has
    fewer than ``min_words`` words or more than ``max_repeat_percent`` of them are in repeated trigrams. It is flagged
    ``depleted`` if boilerplate removal drops more than ``max_removed_share`` of its words or leaves fewer than
    ``min_words_left``.
    """

    max_line_documents: int = 20
    max_line_share: float = 0.05
    min_line_documents: int = 5
    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_share: float = 0.5
    min_words_left: int = 25


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute quality metrics, remove boilerplate and apply the quality rules to every row.

    Computed on the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` and ``base_failed``. Produced by boilerplate
    removal: ``n_removed_lines``, ``n_removed_words``, ``depleted`` and the cleaned ``text``. ``kept`` is true unless
    ``base_failed`` or ``depleted`` is. Input columns other than ``doc_id``, ``text`` and ``host_col`` are ignored.

    Boilerplate matching ignores case, punctuation, whitespace and numeric values; lines without a letter or digit are
    never removed. Null text is treated as empty, and null hosts are grouped as one host. Rows with the same id and text
    each get a result, but count as one document.
    """
    keyed_docs = with_document_key(
        documents,
        F.col("doc_id").cast("long"),
        null_to_empty("text").alias("text"),
        F.xxhash64(F.isnull(host_col), host_col).alias("host"),
    ).drop("row")
    doc_metrics = (
        _with_quality_metrics(keyed_docs)
        .join(
            _find_boilerplate_lines(keyed_docs, rules), [*DOCUMENT_KEY, "host"], "left"
        )
        .fillna({"n_removed_words": 0})
    )

    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    removed_lines = F.coalesce("removed_lines", F.array())
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = (n_removed > 0) & (n_words - n_removed < rules.min_words_left)
    depleted = too_few_words_left | (n_removed > rules.max_removed_share * n_words)
    return doc_metrics.select(
        "doc_id",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        F.size(removed_lines).cast("long").alias("n_removed_lines"),
        "n_removed_words",
        depleted.alias("depleted"),
        _remove_lines(F.col("lines"), removed_lines).alias("text"),
    )


def _find_boilerplate_lines(keyed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``removed_lines`` (line indices) and ``n_removed_words`` for each document that contains boilerplate."""
    alphanumeric = F.regexp_replace(F.lower("line"), r"[^\p{L}\p{M}\p{N}]+", "")
    normalized = F.regexp_replace(alphanumeric, r"[0-9]+", "0")
    line_columns = {
        "digest": F.xxhash64(normalized),
        "n_words": F.size(words(F.col("line"))),
    }
    lines = keyed_docs.select(
        *DOCUMENT_KEY,
        "host",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    lines = materialize(lines.withColumns(line_columns).drop("line"))
    n_documents = F.count_distinct(*DOCUMENT_KEY)
    host_counts = materialize(
        lines.filter("number = 0").groupBy("host").agg(n_documents.alias("n_on_host"))
    )
    line_counts = (
        lines.filter(F.col("digest") != F.xxhash64(F.lit("")))
        .groupBy("host", "digest")
        .agg(n_documents.alias("n"))
    )

    exceeds_max_docs = F.col("n") > rules.max_line_documents
    meets_min_docs = F.col("n") >= rules.min_line_documents
    candidates = skew_aware_join(
        line_counts.filter(exceeds_max_docs | meets_min_docs),
        host_counts,
        ["host"],
        "inner",
    )
    boilerplate = candidates.filter(
        exceeds_max_docs | (F.col("n") > rules.max_line_share * F.col("n_on_host"))
    )
    removed_lines = skew_aware_join(
        lines,
        materialize(boilerplate.select("host", "digest")),
        ["host", "digest"],
        "left_semi",
    )
    return (
        removed_lines.distinct()
        .groupBy(*DOCUMENT_KEY, "host")
        .agg(
            F.collect_list("number").alias("removed_lines"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    return F.array_join(
        F.transform(remaining_indices, lambda index: lines[index]), "\n"
    )


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``lines`` and the ``_METRIC_COLUMNS``. Metrics are computed per row, without a shuffle."""
    df = df.withColumns({"words": words(F.col("text")), "lines": F.split("text", "\n")})
    df = _with_repeated_trigrams(
        df.withColumn(
            "worded", F.filter("lines", lambda line: line.rlike(WORD_PATTERN))
        )
    )
    repeated_word_indices = F.flatten(
        F.transform("repeats", lambda start: F.sequence(start, start + 2))
    )
    metrics = [
        F.size("words"),
        F.length(F.array_join("words", "")),
        F.regexp_count("text", F.lit("[#*$%&|<>]")),
        F.size("worded") - F.size(F.array_distinct("worded")),
        F.size(F.array_distinct(repeated_word_indices)),
    ]
    metric_columns = (
        metric.cast("long").alias(name)
        for name, metric in zip(_METRIC_COLUMNS, metrics)
    )
    return df.select(*DOCUMENT_KEY, "host", "doc_id", "lines", *metric_columns)


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start indices of trigrams that occur more than once in ``words``.

    Sorting makes equal trigrams adjacent. The first sort is on longs, with a hash in the high bits and the start index
    in the low bits. Only the few trigrams that share a hash are then sorted by their words. Each array is stored as a
    column because a lambda would otherwise recompute it for every element.
    """
    text_words = F.col("words")

    def get_trigram(start: Column) -> list[Column]:
        return [text_words[start], text_words[start + 1], text_words[start + 2]]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32) + start

    def to_trigram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    first_words = F.slice(text_words, 1, F.greatest(F.size(text_words) - 2, F.lit(0)))
    candidates = _find_adjacent_duplicates(
        F.col("hashed"), lambda packed: F.shiftright(packed, 32)
    )
    return (
        df.withColumn(
            "hashed", F.sort_array(F.transform(first_words, pack_hash_and_start))
        )
        .withColumn("spelled", F.sort_array(F.transform(candidates, to_trigram_struct)))
        .withColumn(
            "repeats",
            _find_adjacent_duplicates(
                F.col("spelled"), lambda candidate: candidate["words"]
            )["start"],
        )
    )


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(element: Column, index: Column) -> Column:
        return (key(element) == key(F.get(sorted_array, index - 1))) | (
            key(element) == key(F.get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, has_adjacent_duplicate)
