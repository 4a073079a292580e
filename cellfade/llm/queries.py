"""Predefined corpus queries. Each applies one operator to a full table using the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.llm import (
    html_text,
    licenses,
    mixing,
    neighbours,
    packing,
    passages,
    quality,
    simhash,
    toxicity,
    warc,
)
from cellfade.llm.corpus import load
from cellfade.llm.tokens import tokenize_into_pieces
from cellfade.workspace import work_folder

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
MIX_CONFIG = mixing.MixConfig(mixing.cycled_weights([1, 2, 3]), share=1.0, max_epochs=3)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = load(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 20 = 0")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    return build_packing_layout(load(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        load(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics, boilerplate removal counts and quality check results."""
    return quality.assess_quality(load(spark, sf_dir, "documents")).drop("text")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(load(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read back their payload metadata and deduplication references."""
    archive_dir = work_folder(spark, "archive")
    warc.write_archive(load(spark, sf_dir, "pages"), archive_dir)
    captures = warc.list_captures(warc.read_archive(spark, archive_dir))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, stripping markup and surrounding boilerplate."""
    extracted = html_text.extract_main_text(load(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their match positions."""
    scanned = licenses.scan_licenses(load(spark, sf_dir, "documents"))
    return scanned.select("doc_id", "license", "terms", "coverage", "matches")


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen earlier in the corpus, and return the texts with the removed spans."""
    trimmed = passages.remove_repeated_passages(
        load(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return trimmed.select("doc_id", "text", "n_removed_words", "removed")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how much of each document to sample, with source weights cycling through 1, 2, 3 and at most 3 epochs."""
    plan = mixing.plan_mix(load(spark, sf_dir, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def tokenize_and_pack(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents for ``packing.assemble_sequences``, including each piece's ``ids`` and checksum."""
    return packing.pack(
        _tokenize_documents(documents, tokenizer_dir), SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing ``ids`` with a checksum. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    pieces = _tokenize_documents(documents, tokenizer_dir)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return toxicity.fit_toxicity(
        load(spark, sf_dir, "documents"),
        load(spark, sf_dir, "labels").filter(~_is_held_out()),
    )


def _tokenize_documents(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(documents, tokenizer_file, SEQUENCE_TOKENS, END_ID)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
