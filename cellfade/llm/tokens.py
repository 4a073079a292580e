"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from cellfade.llm.corpus import null_to_empty

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
_TEXT_BYTES_PER_BATCH = 8 * 1024 * 1024
_PIECES_PER_BATCH = 512
_TEXTS_PER_CALL = 16
_WORDS_PER_RUN = 256


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than ``capacity``. Null or empty text yields
    only ``end_id``. Each row is a separate document, even if its id is null or duplicated; other columns are ignored.
    ``tokenizer_file``, in the ``tokenizers`` library format, is loaded on the driver and broadcast to the executors.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Broadcast the tokenizer so it is deserialized once per worker rather than once per task.
    shared = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, _get_token_byte_lengths(tokenizer))
    )
    tokenize = partial(
        _tokenize_batches, shared=shared, capacity=capacity, end_id=end_id
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return texts.mapInArrow(tokenize, from_arrow_schema(_PIECES_SCHEMA))


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's length in bytes.

    Returns None unless the tokenizer is byte-level and no token can cross a boundary from ``_find_word_boundaries``.
    """
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    splits_at_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_words = any(
        set(" \n.,") & set(token["content"]) or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    )
    if config["normalizer"] or spans_words or not splits_at_words:
        return None
    lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token in added_tokens:
        lengths[token["id"]] = len(token["content"].encode())
    return lengths


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism: a task has only one core, and each extra thread would keep its own cache.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, token_lengths = shared.value
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()

    def generate_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        texts = batch["text"]
        encoded = (
            _encode(tokenizer, texts)
            if token_lengths is None
            else _encode_by_words(tokenizer, token_lengths, texts)
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            data = ids.tobytes() + end_id_bytes
            n_ids = len(ids) + 1
            boundaries = [0, *range(n_ids % capacity or capacity, n_ids + 1, capacity)]
            for piece_index, (start, stop) in enumerate(pairwise(boundaries)):
                yield doc_id, piece_index, start, stop - start, data[
                    start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize
                ]

    for sub_batch in chain.from_iterable(map(_split_batch, batches)):
        for rows in batched(generate_pieces(sub_batch), _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)
        pa.default_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of roughly equal byte size to limit the memory used by intermediate arrays."""
    _, offsets = _to_string_buffers(batch["text"])
    n_slices = offsets[-1] // _TEXT_BYTES_PER_BATCH + 1
    start_rows = np.searchsorted(
        offsets[:-1], np.arange(n_slices) * offsets[-1] // n_slices
    )
    for start, stop in pairwise(np.unique([*start_rows, batch.num_rows])):
        yield batch.slice(start, stop - start)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for text_batch in batched(texts.to_pylist(), _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            text_batch, add_special_tokens=False
        ):
            yield np.array(encoding.ids, ID_TYPE)


def _encode_by_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, texts: pa.Array
) -> Iterator[np.ndarray]:
    """Yield the same ids as ``_encode`` several times faster by tokenizing each distinct word only once."""
    data, text_offsets = _to_string_buffers(texts)
    is_boundary = _find_word_boundaries(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = _from_string_buffers(data, word_offsets).dictionary_encode()

    # The distinct words are stored contiguously. Tokenize them in runs, split wherever a token could span two words.
    distinct_data, distinct_offsets = _to_string_buffers(words.dictionary)
    is_run_boundary = ~_find_word_boundaries(distinct_data)[distinct_offsets]
    is_run_boundary[::_WORDS_PER_RUN] = True
    ids = np.concatenate(
        [
            np.empty(0, ID_TYPE),
            *_encode(
                tokenizer,
                _from_string_buffers(distinct_data, distinct_offsets[is_run_boundary]),
            ),
        ]
    )
    id_offsets = np.searchsorted(
        np.cumsum(token_lengths[ids]), distinct_offsets, side="right"
    )
    ids_by_word = pa.LargeListArray.from_arrays(id_offsets, ids)

    for start, stop in pairwise(np.searchsorted(word_offsets, text_offsets)):
        yield ids_by_word.take(words.indices[start:stop]).values.to_numpy()


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets 0 to ``len(data)`` marking boundaries that no token crosses.

    Boundaries fall before a space or newline whose previous character is known not to be whitespace, and between a
    lowercase ASCII letter and a period or comma.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    # Non-ASCII whitespace is encoded as either two bytes starting with C2, or three starting with E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= (
        ((next_bytes == ord(".")) | (next_bytes == ord(",")))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    return is_boundary


def _to_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow string array and the offsets that delimit each string."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_string_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
