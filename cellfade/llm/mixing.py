"""Mix data sources to target weights using weighted random sampling (Efraimidis and Spirakis, 2006).

Each source gets a word budget, which is first filled with as many full epochs as fit. For the remainder, each document
gets an exponential random key divided by its quality, and documents are selected in key order until the budget is
reached. This is equivalent to sampling without replacement with probability proportional to quality.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.llm.corpus import (
    DOCUMENT_KEY,
    with_document_key,
    pick_representative_row,
    null_to_empty,
    words,
)
from cellfade.operators.ranking import rank_in_ranges
from cellfade.operators.skew import join_group_stats
from cellfade.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_MIN_QUALITY = 1e-6
_COPIES_PER_BATCH = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings for a data mix.

    The budget is ``share`` of the corpus word count, split by ``weighting`` and capped at ``max_epochs`` per source.
    ``quality`` is an expression over the document columns and defaults to ``lexical_diversity``. Documents with null,
    NaN or non-positive quality are sampled last.
    """

    weighting: Weighting
    share: float = 1.0
    max_epochs: int = 3
    quality: Column | None = None
    seed: int = 0


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up sources by name, using ``default`` for unlisted and null sources."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    weight = F.try_element_at(weight_map.cast("map<string, double>"), "source")
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(default))
    )


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order of name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_in_ranges(
            sources.withColumn("is_null", F.isnull("source")), [], ["is_null", "source"]
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("n_below") % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def lexical_diversity(text_words: Column) -> Column:
    """Return the ratio of distinct words to the number expected in prose, capped at 1. Repetitive text scores lower."""
    expected_distinct = F.pow(F.greatest(F.size(text_words), F.lit(1)), 0.85)
    return F.least(F.size(F.array_distinct(text_words)) / expected_distinct, F.lit(1.0))


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and words ``taken``.

    Documents are never split, so a source misses its target by at most half a document. Null text has no words and is
    sampled like empty text. A null source forms its own group. Duplicate rows and rows with a null id each count, and
    the plan is independent of input partitioning. Other columns are only used by ``config.quality``.
    """
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return _build_sampling_plan(documents, config).select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and replicated as many times as ``plan_mix`` specifies.

    Rows with the same id, text and source are treated as one document, and one representative row is replicated.
    """
    join_keys = [*DOCUMENT_KEY, "group"]
    copy_counts = (
        _build_sampling_plan(documents, config)
        .groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    sampled = (
        with_document_key(documents, _source_join_key())
        .groupBy(*join_keys)
        .agg(pick_representative_row())
        .join(copy_counts, join_keys)
    )
    # Explode in two stages to keep the arrays small even for heavily duplicated rows.
    batches = sampled.select(
        "row",
        F.explode(F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_BATCH))).alias(
            "left"
        ),
    )
    copy_indices = F.sequence(F.lit(1), F.least("left", F.lit(_COPIES_PER_BATCH)))
    return batches.select("row", F.explode(copy_indices)).select("row.*")


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group")


def _build_sampling_plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    keyed = materialize(_with_sampling_keys(documents, config))
    sources = keyed.groupBy("group", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    budgets = _with_targets(
        materialize(config.weighting(materialize(sources))), config
    ).drop("source")
    ranked = join_group_stats(
        rank_in_ranges(keyed, ["group"], ["draw", *DOCUMENT_KEY, "serial"], "size"),
        budgets,
        ["group"],
        "n_rows",
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    is_sampled = F.col("n_below") + F.col("size") / 2 < remaining_budget
    return ranked.withColumn("copies", full_epochs + is_sampled.cast("long"))


def _with_sampling_keys(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's word count ``size``, exponential sampling key ``draw`` and duplicate tiebreaker ``serial``."""
    quality_cols = (
        []
        if config.quality is None
        else [config.quality.cast("double").alias("quality")]
    )
    text_words = words(null_to_empty("text")).alias("words")
    keyed = with_document_key(
        documents,
        F.col("doc_id").cast("long"),
        F.col("source"),
        _source_join_key(),
        text_words,
        *quality_cols,
    )
    quality = F.col("quality") if quality_cols else lexical_diversity(F.col("words"))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), *DOCUMENT_KEY), 12) + 0.5
    ) / 2**52
    return keyed.select(
        *DOCUMENT_KEY,
        "doc_id",
        "source",
        "group",
        F.size("words").cast("long").alias("size"),
        (
            -F.log(uniform)
            / F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY))
        ).alias("draw"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds ``max_epochs``."""
    weight = F.col("weight")
    max_words = F.col("source_size").cast("double") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight
