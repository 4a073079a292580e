"""Compression-based toxicity scoring: the bytes that a Zstandard dictionary of toxic text saves on a window of words.

Toxic documents consist mostly of non-toxic words, so dictionaries trained on the raw text differ only by noise. The
training terms are therefore selected. The toxic dictionary is trained on terms characteristic of toxic documents, and
the non-toxic one on similar terms from non-toxic documents (hard negatives). The toxic dictionary is appended to the
non-toxic one, so a window's gain, the difference between its two compressed lengths, comes from toxic terms alone.

Gains are calibrated on held-out documents. Each gain is mapped to its weight of evidence (a log-likelihood ratio), and
logistic regression converts the evidence of the highest-scoring span, possibly the whole document, to a probability.
"""

import heapq
import math
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.llm.corpus import encode_utf8
from cellfade.llm.logistic import fit_logistic, logistic
from cellfade.workspace import materialize

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Zstandard stores a block raw unless compression saves several bytes, and doesn't search for matches near the end of a
# block. Padding every window avoids both effects.
_PADDING = bytes(64)
# The three initial match offsets, which end the header of a trained dictionary.
_END_OF_HEADER = struct.pack("<3I", 1, 4, 8)
_MAX_GAIN = 10
_MAX_BORDERLINE_TERMS = 1000
_N_FOLDS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each class is capped at ``sample_documents`` distinct texts and ``sample_bytes`` bytes."""

    sample_documents: int = 4000
    sample_bytes: int = 12 * 1024 * 1024
    dictionary_bytes: int = 48 * 1024
    window_words: int = 4


class CompressionDictionaries(NamedTuple):
    """The contents of the toxic and non-toxic Zstandard dictionaries, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def gain_meter(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that computes the bytes saved by the toxic dictionary on each window of a text."""
        toxic = _compressor(self.ordinary + self.toxic)
        nontoxic = _compressor(self.ordinary)

        def compute_gains(text: bytes) -> np.ndarray:
            windows = list(
                map(
                    b"".join,
                    batched(_encode_terms(_split_words(text)), self.window_words),
                )
            )
            return np.clip(
                _compressed_lengths(nontoxic, windows)
                - _compressed_lengths(toxic, windows),
                0,
                _MAX_GAIN,
            )

        return compute_gains


class ToxicityModel(NamedTuple):
    """A fitted model: dictionaries, the weight of ``evidence`` per gain, and logistic regression ``coefficients``."""

    dictionaries: CompressionDictionaries
    evidence: np.ndarray
    coefficients: np.ndarray

    def score(self, text: str) -> Column:
        """Return the toxicity probability of each full text in a column. Nulls are scored as empty strings."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_gains = self.dictionaries.gain_meter()
            for texts in batches:
                features = np.array(
                    [
                        _extract_features(self.evidence[compute_gains(text.as_py())])
                        for text in texts
                    ]
                )
                yield pa.array(
                    logistic(
                        features.reshape(-1, len(self.coefficients)) @ self.coefficients
                    )
                )

        return toxicity(encode_utf8(text))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and other labels are ignored, and a text with both labels counts as toxic. If the classes can't be
    distinguished, all texts get about the same score: the fraction of toxic labels, or 0.5 if there are no labels.
    """
    texts, is_toxic, toxic_prior = _sample_labelled_texts(documents, labels, config)
    folds = [
        _Fold.of(texts[i::_N_FOLDS], is_toxic[i::_N_FOLDS]) for i in range(_N_FOLDS)
    ]
    gain_fns = [
        _train_dictionaries(folds[:i] + folds[i + 1 :], config).gain_meter()
        for i in range(_N_FOLDS)
    ]
    gains = [gain_fns[i % _N_FOLDS](text) for i, text in enumerate(texts)]
    evidence = _fit_log_likelihood_ratios(gains, is_toxic)
    features = np.array(
        [_extract_features(evidence[text_gains]) for text_gains in gains]
    ).reshape(-1, 3)
    return ToxicityModel(
        _train_dictionaries(folds, config),
        evidence,
        _calibrate(features, is_toxic, toxic_prior),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if the score is at least ``threshold``). Only ``text`` is read."""
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents.filter(model.score("text") < threshold)


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[bytes], np.ndarray, float]:
    """Return sampled texts in hash order, their labels, and the toxic fraction of all labelled texts."""
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select("doc_id", encode_utf8("text").alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    labelled = materialize(
        texts.select("doc_id", "digest", F.length("text").alias("size"))
        .join(doc_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    n_toxic, n_labelled = labelled.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()

    label_by_digest = {}
    for label in (0, 1):
        remaining_bytes = config.sample_bytes
        for row in (
            labelled.filter(F.col("toxic") == label)
            .orderBy("digest")
            .take(config.sample_documents)
        ):
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                label_by_digest[row.digest] = bool(label)
    sampled_digests = documents.sparkSession.createDataFrame(
        pa.table({"digest": pa.array(list(label_by_digest), pa.int64())})
    )
    sampled_texts = (
        texts.join(F.broadcast(sampled_digests), "digest")
        .groupBy("digest")
        .agg(F.min("text"))
    )
    sample = list(_skip_near_duplicates(sorted(sampled_texts.collect())))
    is_toxic = np.array([label_by_digest[digest] for digest, _ in sample], bool)
    return [text for _, text in sample], is_toxic, (n_toxic + 1) / (n_labelled + 2)


def _skip_near_duplicates(
    sample: Sequence[tuple[int, bytes]],
) -> Iterator[tuple[int, bytes]]:
    """Skip texts whose MinHash sketch was mostly seen already, so near-duplicates don't inflate term counts."""
    seen = set()
    for digest, text in sample:
        words = _split_words(text)
        sketch = set(
            heapq.nsmallest(
                16,
                set(map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:])))),
            )
        )
        if 2 * len(sketch & seen) <= len(sketch):
            seen |= sketch
            yield digest, text


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _encode_terms(words: Iterable[bytes]) -> list[bytes]:
    """Encode each word with a checksum, so a whole-word match saves far more bytes than a partial match."""
    return [b"<%b%b>" % (word, xxhash.xxh3_64_digest(word)) for word in words]


def _extract_unique_terms(text: bytes) -> list[bytes]:
    return _encode_terms(set(_split_words(text)))


class _Fold(NamedTuple):
    """A cross-validation fold: its toxic texts, and each term's document frequency in its non-toxic texts."""

    toxic: list[bytes]
    in_ordinary: Counter

    @classmethod
    def of(cls, texts: Sequence[bytes], is_toxic: np.ndarray) -> "_Fold":
        nontoxic_terms = chain.from_iterable(
            map(_extract_unique_terms, compress(texts, ~is_toxic))
        )
        return cls(list(compress(texts, is_toxic)), Counter(nontoxic_terms))


def _train_dictionaries(
    folds: Sequence[_Fold], config: TrainingConfig
) -> CompressionDictionaries:
    nontoxic_counts = Counter()
    for fold in folds:
        nontoxic_counts.update(fold.in_ordinary)
    toxic_terms = _select_toxic_terms(
        [text for fold in folds for text in fold.toxic], nontoxic_counts
    )
    toxic_dictionary = _build_dictionary(toxic_terms, config.dictionary_bytes)

    candidates = sorted(nontoxic_counts.keys() - set(toxic_terms))
    gains = (
        _compressed_lengths(_compressor(b""), candidates)
        - _compressed_lengths(_compressor(toxic_dictionary), candidates)
    ).tolist()
    confusion_scores = {
        term: gain**2 * nontoxic_counts[term]
        for term, gain in zip(candidates, gains)
        if gain > 0
    }
    hard_negatives = heapq.nlargest(
        config.dictionary_bytes // 8, confusion_scores, key=confusion_scores.get
    )
    return CompressionDictionaries(
        toxic_dictionary,
        _build_dictionary(hard_negatives, config.dictionary_bytes),
        config.window_words,
    )


def _select_toxic_terms(
    toxic_texts: Sequence[bytes], nontoxic_counts: Counter
) -> list[bytes]:
    """Return terms overrepresented in toxic documents after multiple-testing correction, most significant first.

    A borderline term's count may be due to chance, so it is counted only in documents with no significant term.
    A term that recurs there but stays below the threshold is included by its checksum alone. That yields a smaller
    gain, which is calibrated separately.
    """
    toxic_counts = Counter(chain.from_iterable(map(_extract_unique_terms, toxic_texts)))
    toxic_fraction = (toxic_counts.total() + 1) / (
        toxic_counts.total() + nontoxic_counts.total() + 2
    )

    def compute_threshold(counts: Counter) -> float:
        return math.log(1 + sum(count > 1 for count in counts.values()))

    def rank_terms(counts: Counter, threshold: float) -> list[bytes]:
        scores = {}
        for term, n_toxic in counts.items():
            n_nontoxic = nontoxic_counts[term]
            if n_toxic > 1 and n_toxic / toxic_fraction >= 10 * n_nontoxic / (
                1 - toxic_fraction
            ):
                observed = ((n_toxic, toxic_fraction), (n_nontoxic, 1 - toxic_fraction))
                scores[term] = sum(
                    n * math.log(n / (n_toxic + n_nontoxic) / expected)
                    for n, expected in observed
                    if n
                )
        return sorted(
            (term for term in scores if scores[term] > threshold),
            key=lambda term: (-scores[term], term),
        )

    # Use a higher threshold for small samples, where false positives are common words and do more harm.
    significant = rank_terms(
        toxic_counts,
        compute_threshold(toxic_counts) + 20 / math.sqrt(len(toxic_texts) + 1),
    )
    unmatched_docs = filter(
        set(significant).isdisjoint, map(_extract_unique_terms, toxic_texts)
    )
    unmatched_counts = Counter(chain.from_iterable(unmatched_docs))
    borderline = rank_terms(unmatched_counts, compute_threshold(unmatched_counts))
    low_confidence = rank_terms(unmatched_counts, 0)[len(borderline) :][
        :_MAX_BORDERLINE_TERMS
    ]
    return significant + borderline + [term[-9:] for term in low_confidence]


def _build_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Build dictionary content from all samples if they fit (highest ranked last), or else with Zstandard's trainer."""
    if sum(map(len, samples)) <= max_bytes or len(samples) < 16:
        return b"\1".join(reversed(samples))[-max_bytes:]
    trained = zstandard.train_dictionary(
        max_bytes, [sample + b"\1" for sample in samples], k=256, d=6, split_point=1.0
    )
    return trained.as_bytes().rpartition(_END_OF_HEADER)[2]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a greedy compressor (5-byte minimum match) with no preset entropy tables, so gains measure matches."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        window_log=18,
        hash_log=15,
        chain_log=14,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\1" * 16, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, windows: Sequence[bytes]
) -> np.ndarray:
    return np.array(
        [len(compressor.compress(window + _PADDING)) for window in windows], np.int64
    )


def _fit_log_likelihood_ratios(
    gains: Sequence[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    """Estimate the toxic vs. non-toxic log-likelihood ratio of each window gain, constrained to be non-decreasing."""
    counts = np.zeros((2, _MAX_GAIN + 1))
    for text_gains, label in zip(gains, is_toxic):
        counts[int(label)] += np.bincount(text_gains, minlength=_MAX_GAIN + 1)
    if not counts.any(axis=1).all():
        return np.zeros(_MAX_GAIN + 1)
    p_nontoxic, p_toxic = counts / counts.sum(axis=1, keepdims=True) + 1 / counts.sum()
    return np.maximum.accumulate(np.log(p_toxic / p_nontoxic))


def _extract_features(evidence: np.ndarray) -> tuple[float, float, float]:
    """Return an intercept, the log-scaled maximum subarray sum of the evidence, and the log-scaled window count."""
    prefix_sums = np.append(0.0, np.cumsum(evidence))
    return (
        1.0,
        math.log1p((prefix_sums - np.minimum.accumulate(prefix_sums)).max()),
        math.log1p(len(evidence)) / 4,
    )


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit a logistic regression, reweighting the classes to match their proportions in the corpus."""
    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    weights = (
        np.where(is_toxic, toxic_prior, 1 - toxic_prior) * len(is_toxic) / class_sizes
    )
    return fit_logistic(features, is_toxic, weights, prior=np.zeros(features.shape[1]))
