"""Corpus table loading, plus the word tokenization and document key shared by all text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.sources.tables import table_location

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Composite key used to identify and sort documents. Both columns are non-null.
DOCUMENT_KEY = ["id", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1


def load(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Load a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_location(tables_dir, table_name))


def null_to_empty(text_col: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(text_col), F.lit(""))


def encode_utf8(text_col: str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text_col).cast("binary")


def words(text_col: Column) -> Column:
    """Tokenize text into an array of words, preserving order."""
    return F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), 0)


def with_document_key(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``DOCUMENT_KEY``, any ``extra_cols`` and the original ``row``, nested in a struct to avoid name clashes.

    ``doc_id`` may be null or duplicated, so it is not a safe join key on its own. Rows with the same ``doc_id``
    and ``text`` share a key. Keys sort by ``doc_id``, nulls last, and then by a hash of the text.
    """
    doc_id = F.col("doc_id").cast("long")
    return documents_df.select(
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(doc_id, "text").alias("variant"),
        *extra_cols,
        F.struct("*").alias("row"),
    )


def pick_representative_row() -> Column:
    """Return an aggregate that deterministically picks one ``row`` per group of ``with_document_key`` output."""
    return F.min_by("row", F.col("row").cast("string")).alias("row")
