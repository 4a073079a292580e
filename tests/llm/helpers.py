"""Helpers for building small test corpora. All text here and in the tests is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.llm.corpus import WORD_PATTERN
from tests.helpers import table

DOCUMENT_COLUMNS = "doc_id long, text string, source string"
# Names that collide with the operators' intermediate or output columns.
CLASHING_NAMES = (
    "id variant row size words lines host group first fingerprint matches digest start score count n copies leaf name"
).split()

_SYLLABLES = "ka lo mi ne ru sa te vo an is or ul be di fa gu é ß".split()


def prose(n_words: int, seed: int, line_words: int = 0) -> str:
    """Generate ``n_words`` random words, with ``line_words`` words per line if specified."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    step = line_words or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long text, and duplicate rows and ids."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n\x0b\x0c\r ", "b"),
        (None, prose(70, 9004), "a"),
        (None, None, None),
        (9005, prose(80, 9005, 10), "b"),
        (9005, prose(80, 9005, 10), "b"),
        (9005, prose(60, 9006), "b"),
        (9007, prose(70_000, 9007, 500), ""),
        (-9008, "ÉCLAIR Straße x 漢字 😀 \x00 A B", "ü"),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, source)`` or ``(doc_id, text)`` rows, plus ``CLASHING_NAMES`` columns."""
    return with_clashing_columns(table(spark, DOCUMENT_COLUMNS, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})
