"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A linear classifier gives each block its log-odds of being content, which set its source or sink edge capacity.
Smoothness edges connect blocks that are consecutive or close in the DOM tree and penalize assigning them different
labels. Solving for the maximum flow then separates content from boilerplate across the whole page, so a one-word
paragraph inside an article is kept and a long teaser inside a menu is dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.llm.corpus import null_to_empty
from cellfade.llm.html_blocks import Block, Element, parse_blocks
from cellfade.llm.html_features import BlockFeatures, extract_block_features
from cellfade.llm.logistic import fit_logistic
from cellfade.llm.mincut import solve_min_cut

_CAPACITY_PER_LOGIT = 100
_MAX_ANCESTOR_DISTANCE = 4


@dataclass(frozen=True)
class BlockWeights:
    """Feature coefficients (``classifier``) and smoothness edge costs, both in log-odds of being content.

    The defaults are hand-tuned for common layouts. Use ``fit_block_weights`` to fit them to labelled pages.
    """

    classifier: BlockFeatures = BlockFeatures(
        constant=-1.0,
        doubled_length=0.7,
        ends_sentence=0.5,
        text_tag=1.0,
        headline=7.0,
        link_share=-5.0,
        furniture_share=-20.0,
        in_core=4.5,
    )
    adjacency: float = 0.4
    proximity: float = 1.2


def extract_main_text(
    pages_df: DataFrame, weights: BlockWeights = BlockWeights()
) -> DataFrame:
    """Add or replace ``text`` with the content blocks of each row's full ``html``, in order, separated by blank lines.

    Null pages and pages without content yield an empty string. Malformed HTML is parsed leniently and never fails.
    Rows are processed independently with no shuffle, so duplicate rows and other columns pass through unchanged.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), weights) for html in html_batch],
            pa.string(),
        )

    return pages_df.withColumn(
        "text", extract(F.make_valid_utf8(null_to_empty("html")))
    )


def extract_page_text(html: str, weights: BlockWeights = BlockWeights()) -> str:
    """Extract the main text of a single page."""
    blocks, elements = parse_blocks(html)
    logits = (
        math.sumprod(weights.classifier, features)
        for features in extract_block_features(blocks, elements)
    )
    terminal_capacities = [round(logit * _CAPACITY_PER_LOGIT) for logit in logits]
    edges = [
        (u, v, round(cost * _CAPACITY_PER_LOGIT))
        for u, v, cost in _build_smoothness_edges(blocks, weights)
    ]
    return "\n\n".join(
        block.text
        for block, is_content in zip(blocks, solve_min_cut(terminal_capacities, edges))
        if is_content
    )


def fit_block_weights(
    pages_df: DataFrame,
    prior: BlockWeights = BlockWeights(),
    sample_blocks: int = 200_000,
) -> BlockWeights:
    """Train the classifier on at most ``sample_blocks`` blocks from pages with ``html`` and ground-truth ``text``.

    A block is labelled as content if it matches a paragraph of ``text``. Pages with null ``text`` are ignored, and
    weights with little evidence in the sample stay close to the ``prior``.
    """
    labelled_df = pages_df.filter(F.isnotnull("text")).select(
        F.make_valid_utf8(null_to_empty("html")).alias("html"), "text"
    )
    hashed_df = labelled_df.withColumn("page", F.xxhash64("html"))
    examples_df = hashed_df.mapInArrow(
        _build_training_examples, "page long, x array<double>, y boolean"
    )
    sample = examples_df.orderBy("page", "x", "y").limit(sample_blocks).toArrow()
    features = np.array(sample["x"].to_pylist()).reshape(-1, len(BlockFeatures._fields))
    coefficients = fit_logistic(
        features,
        sample["y"].to_numpy(),
        np.ones(len(features)),
        np.array(prior.classifier),
    )
    return replace(prior, classifier=BlockFeatures(*coefficients.tolist()))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            (blocks, elements), paragraphs = parse_blocks(row["html"]), set(
                row["text"].split("\n\n")
            )
            if blocks:
                features = list(
                    np.array(list(extract_block_features(blocks, elements)), float)
                )
                labels = [block.text in paragraphs for block in blocks]
                yield pa.record_batch(
                    {"page": [row["page"]] * len(blocks), "x": features, "y": labels}
                )


def _build_smoothness_edges(
    blocks: list[Block], weights: BlockWeights
) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to the previous block, and to its previous sibling if that is not adjacent."""
    last_index_by_parent = {}
    for index, block in enumerate(blocks):
        if index:
            proximity = _dom_proximity(blocks[index - 1].box, block.box)
            yield index - 1, index, weights.adjacency + weights.proximity * proximity
        sibling_index = last_index_by_parent.get(block.box.parent, index - 1)
        if sibling_index != index - 1:
            yield sibling_index, index, weights.proximity / 2
        last_index_by_parent[block.box.parent] = index


def _dom_proximity(left: Element, right: Element) -> float:
    """Return 1 for sibling elements, halved for each additional level up to their common ancestor."""
    left_ancestors, right_ancestors = {left}, {right}
    for level in range(_MAX_ANCESTOR_DISTANCE):
        left = left.parent or left
        right = right.parent or right
        left_ancestors.add(left)
        right_ancestors.add(right)
        if left_ancestors & right_ancestors:
            return 0.5**level
    return 0.0
