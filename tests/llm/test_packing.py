"""Test token pieces against direct tokenizer output, and packing against sequential best-fit decreasing."""

import bisect
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellfade.llm import queries, tokens
from cellfade.llm.packing import pack, assemble_sequences
from tests.helpers import assert_same_rows, table
from tests.llm.helpers import documents, edge_case_rows, prose, with_clashing_columns

BYTE_LEVEL_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
WORD_LEVEL_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [*" \n\r\t\x1caA'7.,é漢あ😀", "  ", "the", "'s", "<|endoftext|>"]
UNICODE_SPACES = [
    chr(code) for code in (0x85, 0xA0, 0x1680, 0x2003, 0x2028, 0x205F, 0x3000)
]


def expected_pieces(rows, tokenizer_file: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, stop in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(stop - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    np.array(token_ids[start:stop], "<u4").tobytes(),
                )
            )
    return pieces


def n_best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_contiguous_sequences(packed, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def byte_level():
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER)
    return tokenizer, tokens._get_token_byte_lengths(tokenizer)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS + UNICODE_SPACES), max_size=25
        ).map("".join),
        min_size=1,
    )
)
def test_encoding_by_words_matches_full_text_encoding(byte_level, texts):
    encoded = [
        token_ids.tolist()
        for token_ids in tokens._encode_by_words(*byte_level, pa.array(texts))
    ]
    assert encoded == [
        byte_level[0].encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packs_every_piece_of_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, " a" * 1023), (2, " a" * 1024), (3, " a" * 2047)]
    packed = queries.build_packing_layout(documents(spark, rows)).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, BYTE_LEVEL_TOKENIZER, 1024)
    ]
    assert_same_rows([row[:5] for row in packed], expected)
    assert count_contiguous_sequences(packed, 1024) == n_best_fit_decreasing(
        [piece[3] for piece in expected], 1024
    )


def test_sequences_preserve_piece_token_ids_with_word_level_tokenizer(spark):
    rows = [(n, prose(3 + n, n)) for n in range(12)]
    pieces = []
    for row in assemble_sequences(
        pack(
            tokens.tokenize_into_pieces(
                documents(spark, rows), WORD_LEVEL_TOKENIZER, 32, 2
            ),
            32,
        )
    ).collect():
        offsets = 4 * np.cumsum([0, *row.lengths])
        pieces += [
            (doc_id, row.ids[start:stop])
            for doc_id, start, stop in zip(row.doc_ids, offsets, offsets[1:])
        ]
    assert_same_rows(
        pieces,
        [
            (piece[0], piece[4])
            for piece in expected_pieces(rows, WORD_LEVEL_TOKENIZER, 32)
        ],
    )


def test_packing_uses_best_fit_and_prioritizes_longer_pieces(spark):
    packed = pack(
        table(spark, "length long", [(n,) for n in (70, 60, 55, 29, 28)]), 100
    ).collect()
    sequence_by_length = {row.length: row.sequence_id for row in packed}
    assert (sequence_by_length[29], sequence_by_length[28]) == (
        sequence_by_length[70],
        sequence_by_length[60],
    )


@pytest.mark.parametrize(
    "lengths",
    [random.Random(1).choices(range(1, 90), k=3000), [1] * 2500 + [30] * 1200 + [128]],
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, lengths):
    packed = pack(
        with_clashing_columns(
            table(spark, "length long, offset string", [(n, "x") for n in lengths])
        ),
        128,
    ).collect()
    assert sorted(row.length for row in packed) == sorted(lengths) and {
        row.id for row in packed
    } == {"mine"}
    assert count_contiguous_sequences(packed, 128) <= 1.005 * n_best_fit_decreasing(
        lengths, 128
    )


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_packing_layout(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="A length must be 1 to 10"):
        pack(table(spark, "length long", [(length,)]), 10)
