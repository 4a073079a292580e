"""Passage-level deduplication using content-defined chunking with a gear rolling hash.

Text is split at word boundaries where the rolling hash is a local minimum. Chunk boundaries depend only on the
surrounding words, so a passage produces the same chunks regardless of its position or of text inserted before it.

A word is removed if it is in a window of ``min_words`` words that also occurs earlier. Each window selects one of its
chunks as an anchor, and identical windows select the same one. Consecutive windows with the same anchor form a segment
(or stretch). A segment with a unique anchor contains no duplicates, and a segment whose content occurs earlier is
removed entirely. Only segments that share an anchor but differ in content, such as those at the ends of a passage, are
compared window by window.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    with_document_key,
    encode_utf8,
)
from cellfade.operators.skew import skew_aware_join
from cellfade.workspace import materialize

# A fixed pseudorandom value for each byte. The hash is 16 bits wide, so it depends only on the last 16 bytes.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
# Maximum number of words, each with its trailing space, that those 16 bytes can span.
_HASHED_WORDS = 8
_DOCUMENTS_PER_BATCH = 2048
_SEGMENT_COLUMNS = {"start": "int", "stop": "int", "anchor": "long", "digest": "long"}
_CONTENT_KEY = ["anchor", "digest"]
_TRIM_RESULT_SCHEMA = "text string, n_removed_words long, removed array<struct<start: long, stop: long, first_seen_in: long>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings for removing duplicate passages of at least ``min_words`` words.

    A chunk boundary has the lowest hash within ``radius`` words on either side, so chunks average ``2 * radius + 1``
    words. Without a local minimum, as in a run of one repeated word, a boundary is forced after ``max_chunk_words``.
    """

    min_words: int = 50
    radius: int = 3
    max_chunk_words: int = 24


def remove_repeated_passages(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages from ``text`` that already occur under a smaller ``doc_id`` or earlier in the same text.

    Returns all input rows and columns plus ``n_removed_words`` and ``removed``, overwriting columns with those names.
    ``removed`` lists the removed spans as code point offsets into the original text, each with an id it was first seen
    in. Passages are compared word by word, ignoring whitespace differences. Null text stays null. Rows with a null id
    rank last. Rows with the same id and text count as one document and are trimmed identically.

    A word is removed if and only if it is among ``min_words`` consecutive words that also start at an earlier position.
    The two occurrences may overlap, so a long run of a repeated phrase collapses to a single copy.
    """
    row = (
        F.col("row")
        .withField("n_removed_words", F.coalesce("trimmed.n_removed_words", F.lit(0)))
        .withField("removed", F.coalesce("trimmed.removed", F.array()))
    )
    return _trim_documents(documents, chunking).select(row.alias("row")).select("row.*")


def deduplicate_passages(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Trim texts like ``remove_repeated_passages``, but keep the input schema and drop rows that lose all words."""
    should_keep = F.isnull("trimmed") | F.col("trimmed.text").rlike(WORD_PATTERN)
    # Avoid a filter here: predicate pushdown would evaluate the trimming UDF twice.
    return _trim_documents(documents, chunking).select(
        F.inline(F.when(should_keep, F.array("row")))
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, vectorized by recursive doubling."""
    hashes = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_text(
    text: bytes, chunking: ChunkingConfig = ChunkingConfig()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk boundaries as word indices, and each chunk's 64-bit digest."""
    normalized, offsets = _normalize_whitespace(text)
    boundaries, _ = _edges(normalized, offsets, chunking)
    return boundaries, _hash_spans(
        normalized, offsets[boundaries[:-1]], offsets[boundaries[1:]]
    )


def _normalize_whitespace(text: bytes) -> tuple[bytes, np.ndarray]:
    """Return the text with a single space after each word, and the byte offsets of each word and of the end."""
    normalized = b" ".join([*text.split(), b""])
    return normalized, np.append(
        0, np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")) + 1
    )


def _hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    digests = [
        xxhash.xxh3_64_digest(data[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.frombuffer(b"".join(digests), "<i8")


def _edges(
    normalized: bytes, offsets: np.ndarray, chunking: ChunkingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk boundaries as word indices, and whether each chunk starts at a content-defined boundary."""
    hashes = compute_gear_hashes(np.frombuffer(normalized, np.uint8))[offsets[1:] - 1]

    is_cut_point = np.zeros(len(hashes), bool)
    is_cut_point[chunking.radius : -chunking.radius] = True
    for step in range(1, chunking.radius + 1):
        is_cut_point[step:] &= hashes[step:] < hashes[:-step]
        is_cut_point[:-step] &= hashes[:-step] < hashes[step:]
    cut_points = [0, *(np.flatnonzero(is_cut_point) + 1).tolist(), len(hashes)]
    starts = (
        start
        for left, right in pairwise(cut_points)
        for start in range(left, right, chunking.max_chunk_words)
    )
    boundaries = np.array([*starts, len(hashes)], np.int32)
    return boundaries, np.append(False, is_cut_point)[boundaries[:-1]]


def _segment_text(text: bytes, chunking: ChunkingConfig) -> tuple[np.ndarray, ...]:
    """Group a text's windows into segments and return the ``_SEGMENT_COLUMNS`` arrays. Each window is in one segment.

    A chunk's context is its own words plus those that determine its boundaries. Among the contexts fully contained in a
    window, the anchor is that of the first chunk with the smallest digest. A window containing none is its own anchor.
    """
    normalized, offsets = _normalize_whitespace(text)
    boundaries, is_content_defined = _edges(normalized, offsets, chunking)
    anchor_starts = boundaries[:-1][is_content_defined]
    anchor_stops = boundaries[1:][is_content_defined]
    desc_order = np.argsort(
        _hash_spans(normalized, offsets[anchor_starts], offsets[anchor_stops]),
        kind="stable",
    )[::-1]
    anchor_starts = anchor_starts[desc_order] - chunking.radius - _HASHED_WORDS
    anchor_stops = anchor_stops[desc_order] + chunking.radius

    windows = np.arange(len(offsets) - chunking.min_words, dtype=np.int32)
    anchor_indices = windows + len(anchor_starts)
    window_ranges = zip(
        np.maximum(anchor_stops - chunking.min_words, 0).tolist(),
        anchor_starts.tolist(),
    )
    for anchor_index, (first_window, last_window) in enumerate(window_ranges):
        if first_window <= last_window:
            anchor_indices[first_window : last_window + 1] = anchor_index
    anchor_starts = np.append(anchor_starts, windows)
    anchor_stops = np.append(anchor_stops, windows + chunking.min_words)

    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = anchor_indices[1:] != anchor_indices[:-1]
    starts = windows[is_boundary[:-1]]
    stops = windows[is_boundary[1:]] + chunking.min_words
    anchors = _hash_spans(
        normalized,
        offsets[anchor_starts[anchor_indices[starts]]],
        offsets[anchor_stops[anchor_indices[starts]]],
    )
    return (
        starts,
        stops,
        anchors,
        _hash_spans(normalized, offsets[starts], offsets[stops]),
    )


def _windows(
    text: bytes, stretches: list[dict], min_words: int
) -> tuple[np.ndarray, ...]:
    """Expand the given segments into individual windows and return their ``_SEGMENT_COLUMNS`` arrays."""
    normalized, offsets = _normalize_whitespace(text)
    ranges = [
        np.arange(segment["start"], segment["stop"] - min_words + 1, dtype=np.int32)
        for segment in stretches
    ]
    anchors = np.repeat(
        np.array([segment["anchor"] for segment in stretches], np.int64),
        list(map(len, ranges)),
    )
    starts = np.concatenate(ranges)
    return (
        starts,
        starts + min_words,
        anchors,
        _hash_spans(normalized, offsets[starts], offsets[starts + min_words]),
    )


def _trim_documents(documents: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each ``row`` with its updated text, and a ``trimmed`` struct that is null if nothing was removed."""
    keyed_docs = with_document_key(documents)
    match = F.struct("start", "stop", "origin_id")
    matches_by_doc = (
        _find_duplicate_spans(keyed_docs, chunking)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(match).alias("matches"))
    )
    affected_text = F.when(F.isnotnull("matches"), F.make_valid_utf8("row.text"))
    trimmed = keyed_docs.join(matches_by_doc, DOCUMENT_KEY, "left").select(
        "row", _trim_text_column(affected_text).alias("trimmed")
    )
    return trimmed.withColumn(
        "row", F.col("row").withField("text", F.coalesce("trimmed.text", "row.text"))
    )


def _find_duplicate_spans(keyed_docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return word ranges that also occur earlier. Together they cover every duplicate window."""
    texts = keyed_docs.select(*DOCUMENT_KEY, encode_utf8("row.text").alias("text"))
    segments = _build_segment_table(texts, partial(_segment_text, chunking=chunking))
    originals, duplicate_segments = _split_originals_and_duplicates(
        _filter_shared_anchors(segments)
    )

    # A window's first occurrence is always in a segment's first occurrence, so duplicate segments can be skipped.
    segment = F.struct("start", "stop", "anchor")
    candidates = materialize(
        _filter_shared_anchors(originals)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(segment).alias("stretches"))
    )
    candidate_texts = (
        skew_aware_join(
            texts, candidates.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
        )
        .dropDuplicates(DOCUMENT_KEY)
        .join(candidates, DOCUMENT_KEY)
    )
    _, duplicate_windows = _split_originals_and_duplicates(
        _build_segment_table(
            candidate_texts, partial(_windows, min_words=chunking.min_words)
        )
    )
    return duplicate_segments.distinct().union(duplicate_windows)


def _build_segment_table(texts: DataFrame, find: Callable) -> DataFrame:
    """Apply ``find`` to each row's non-key columns and materialize its ``_SEGMENT_COLUMNS`` with ``DOCUMENT_KEY``."""
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (
            dict.fromkeys(DOCUMENT_KEY, "long") | _SEGMENT_COLUMNS
        ).items()
    )
    return materialize(
        texts.mapInArrow(partial(_generate_segment_batches, find=find), schema)
    )


def _generate_segment_batches(
    batches: Iterator[pa.RecordBatch], find: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
            sub_batch = batch.slice(offset, _DOCUMENTS_PER_BATCH)
            results = [
                find(*(value.as_py() for value in row))
                for row in zip(*sub_batch.drop_columns(DOCUMENT_KEY).columns)
            ]
            row_indices = np.repeat(
                np.arange(sub_batch.num_rows), [len(result[0]) for result in results]
            )
            columns = dict(zip(_SEGMENT_COLUMNS, map(np.concatenate, zip(*results))))
            yield pa.record_batch(
                {name: sub_batch[name].take(row_indices) for name in DOCUMENT_KEY}
                | columns
            )


def _filter_shared_anchors(stretches: DataFrame) -> DataFrame:
    shared_anchors = materialize(
        stretches.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return materialize(stretches.join(shared_anchors, "anchor", "left_semi"))


def _split_originals_and_duplicates(
    stretches: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the first segment per content key, and its duplicates' positions with its document id as ``origin_id``."""
    position = F.struct(*DOCUMENT_KEY, "start", "stop")
    originals = materialize(
        stretches.groupBy(*_CONTENT_KEY).agg(F.min(position).alias("first"))
    )
    duplicates = stretches.join(originals, _CONTENT_KEY).filter(
        position != F.col("first")
    )
    duplicates = materialize(
        duplicates.select(
            *DOCUMENT_KEY, "start", "stop", F.col("first.id").alias("origin_id")
        )
    )
    return originals.select("first.*", "anchor"), duplicates


def _trim_text_column(text: Column) -> Column:
    """Remove the ``matches`` spans from the text. Returns a ``_TRIM_RESULT_SCHEMA`` struct, or null if there are none."""
    span_type = pa.struct(dict.fromkeys(["start", "stop", "first_seen_in"], pa.int64()))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_removed_words": pa.int64(),
            "removed": pa.list_(span_type),
        }
    )

    @F.arrow_udf(_TRIM_RESULT_SCHEMA)
    def trim(texts: pa.Array, matches: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), doc_matches.as_py())
            for text, doc_matches in zip(texts, matches)
        )
        return pa.array(
            [
                _trim_text(text, doc_matches) if text else None
                for text, doc_matches in pairs
            ],
            result_type,
        )

    return trim(text, "matches")


def _trim_text(text: str, matches: list[dict]) -> tuple:
    spans = _merge_overlapping_spans(matches)
    word_offsets = [
        *(word.start() for word in re.finditer(WORD_PATTERN, text)),
        len(text),
    ]
    removed = [
        (word_offsets[start], word_offsets[stop], origin_id)
        for start, stop, origin_id in spans
    ]
    boundaries = [
        0,
        *(offset for start, stop, _ in removed for offset in (start, stop)),
        len(text),
    ]
    trimmed_text = "".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return trimmed_text, sum(stop - start for start, stop, _ in spans), removed


def _merge_overlapping_spans(matches: list[dict]) -> list[list[int]]:
    """Merge overlapping or adjacent spans, keeping the ``origin_id`` of the first."""
    merged = []
    for span in sorted(
        [match["start"], match["stop"], match["origin_id"]] for match in matches
    ):
        if merged and span[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span[1])
        else:
            merged.append(span)
    return merged
