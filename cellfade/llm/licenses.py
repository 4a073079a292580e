"""License detection by aligning documents with templates, as in patience diff.

The alignment anchors on tokens that occur exactly once in both the text and the template, keeps the longest increasing
subsequence of those anchors, and repeats on the gaps between them. Coverage is the fraction of template tokens matched,
so detection tolerates names, dates, comment markers and rewrapped lines.
"""

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.llm.corpus import null_to_empty
from cellfade.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches a run of letters or a number. Drops a version's "v" prefix and ".0" suffix, as in "GPLv3.0".
_TOKEN_PATTERN = re.compile(
    r"([^\W\d_]+)(?<![vV](?=\d))|[vV]?(\d+(?:\.\d*[1-9]\d*)*)(?:\.0+\b)?"
)
_MATCHES_SCHEMA = "array<struct<license: string, terms: string, coverage: double, start: long, stop: long>>"


class LicenseMatch(NamedTuple):
    """A template match spanning tokens ``first`` to ``last`` inclusive. ``merit`` is matched minus skipped tokens."""

    merit: int
    coverage: float
    first: int
    last: int
    template: LicenseTemplate


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or replace ``matches`` (all licenses in ``text``) and the best match's ``license``, ``terms``, ``coverage``.

    Each match has those three fields plus ``start`` and ``stop`` offsets in code points. When matches overlap, only the
    highest-scoring one is kept, with ties broken by position and then template order. Null text, or text without a
    license, gets no matches, a null license and a coverage of 0. Each row is scanned in full and independently.
    """
    fields = {
        "license": "string",
        "terms": "string",
        "coverage": "float64",
        "start": "int64",
        "stop": "int64",
    }
    arrow_type = pa.list_(pa.struct(pa.schema(fields)))
    tokenized_templates = [
        (template, tokenize(template.text), set(tokenize(template.required)))
        for template in templates
    ]

    @F.arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan(text.as_py(), tokenized_templates, min_coverage) for text in texts],
            arrow_type,
        )

    best_match = F.get("matches", 0)
    scanned = documents.withColumn(
        "matches", scan(F.make_valid_utf8(null_to_empty("text")))
    )
    return scanned.withColumns(
        {
            "license": best_match["license"],
            "terms": best_match["terms"],
            "coverage": F.coalesce(best_match["coverage"], F.lit(0.0)),
        }
    )


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and numbers."""
    return [word.lower() or number for word, number in _TOKEN_PATTERN.findall(text)]


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the (text, template) index pairs of aligned tokens, increasing in both indices."""
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        if anchors := _longest_increasing_subsequence(
            _find_anchors(text, template, text_range, template_range)
        ):
            pairs += anchors
            left_bounds, right_bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
            ], [*anchors, (text_range.stop, template_range.stop)]
            new_gaps = (
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in zip(left_bounds, right_bounds)
            )
            gaps += filter(all, new_gaps)
    return sorted(pairs)


def _find_anchors(
    text: Sequence[str],
    template: Sequence[str],
    text_range: range,
    template_range: range,
) -> list[tuple[int, int]]:
    """Return the index pairs of tokens that occur exactly once in each range.

    Falls back to a matching endpoint, then to the first occurrences of the rarest shared token.
    """
    text_positions = defaultdict(list)
    template_positions = defaultdict(list)
    for pos in template_range:
        template_positions[template[pos]].append(pos)
    for pos in text_range:
        if text[pos] in template_positions:
            text_positions[text[pos]].append(pos)
    unique_pairs = [
        (positions[0], template_positions[token][0])
        for token, positions in text_positions.items()
        if len(positions) == len(template_positions[token]) == 1
    ]
    if unique_pairs or not text_positions:
        return unique_pairs
    endpoints = [
        (text_range[end], template_range[end])
        for end in ((0, -1) if text_range.start else (-1, 0))
    ]
    matching_endpoints = [(i, j) for i, j in endpoints if text[i] == template[j]]
    rarest_token = min(
        text_positions,
        key=lambda token: len(text_positions[token]) + len(template_positions[token]),
    )
    return matching_endpoints[:1] or [
        (text_positions[rarest_token][0], template_positions[rarest_token][0])
    ]


def _longest_increasing_subsequence(
    anchors: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of anchors with increasing template indices, using patience sorting."""
    pile_tops, piles = [], []
    for anchor in anchors:
        pile_idx = bisect_left(pile_tops, anchor[1])
        pile_tops[pile_idx : pile_idx + 1] = [anchor[1]]
        piles[pile_idx : pile_idx + 1] = [
            (anchor, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        anchor, node = node
        subsequence.append(anchor)
    return subsequence[::-1]


def _scan(
    text: str,
    tokenized_templates: list[tuple[LicenseTemplate, list[str], set[str]]],
    min_coverage: float,
) -> list[tuple]:
    tokens = tokenize(text)
    vocabulary = set(tokens)
    candidates = [
        match
        for template, template_tokens, required in tokenized_templates
        if required <= vocabulary
        for match in _find_template_matches(
            tokens, template, template_tokens, required, min_coverage
        )
    ]
    if not candidates:
        return []
    spans = [token.span() for token in _TOKEN_PATTERN.finditer(text)]
    is_covered = np.zeros(len(tokens), bool)
    matches = []
    for _, coverage, first, last, template in sorted(
        candidates, key=lambda match: (-match.merit, match.first)
    ):
        if not is_covered[first : last + 1].any():
            is_covered[first : last + 1] = True
            matches.append(
                (
                    template.license,
                    template.terms,
                    coverage,
                    spans[first][0],
                    spans[last][1],
                )
            )
    return matches


def _find_template_matches(
    tokens: list[str],
    template: LicenseTemplate,
    template_tokens: list[str],
    required: set[str],
    min_coverage: float,
) -> Iterator[LicenseMatch]:
    """Align the template with sliding windows over the text, skipping windows with too few template tokens to match.

    Windowing keeps matches local and preserves unique anchors in long texts. Any span up to 25% longer than the
    template fits entirely within some window.
    """
    min_matched = max(math.ceil(min_coverage * len(template_tokens)), 1)
    window_size = len(template_tokens) * 3 // 2
    stride = max(len(template_tokens) // 4, 1)
    vocabulary = set(template_tokens)
    cumulative_hits = np.append(0, np.cumsum([token in vocabulary for token in tokens]))
    starts = np.arange(0, len(tokens), stride)
    for start in starts[
        cumulative_hits[np.minimum(starts + window_size, len(tokens))]
        - cumulative_hits[starts]
        >= min_matched
    ].tolist():
        pairs = patience_alignment(tokens[start : start + window_size], template_tokens)
        if len(pairs) >= min_matched and required <= {
            template_tokens[pos] for _, pos in pairs
        }:
            first = start + pairs[0][0]
            last = start + pairs[-1][0]
            n_skipped = (last + 1 - first - len(pairs)) + (
                len(template_tokens) - len(pairs)
            )
            yield LicenseMatch(
                len(pairs) - n_skipped,
                len(pairs) / len(template_tokens),
                first,
                last,
                template,
            )
