"""Test the compression-based toxicity classifier on held-out data. The insults are made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from cellfade.llm import queries, toxicity
from cellfade.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import assert_same_rows, table
from tests.llm.helpers import documents, edge_case_rows, prose

INSULTS = "grubwit snarfle dolk mudnoggin blerch wazzit".split()


def insulting(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = prose(n_words, seed).split()
    for pos in rng.sample(range(n_words), 2 + n_words // 50):
        words[pos] = rng.choice(INSULTS)
    return " ".join(words)


def make_labelled_documents(spark, doc_ids):
    rows = [(n, (insulting if n % 5 == 0 else prose)(20 + n % 170, n)) for n in doc_ids]
    return documents(spark, rows), table(
        spark, "doc_id long, toxic int", [(n, int(n % 5 == 0)) for n in doc_ids]
    )


@pytest.fixture(scope="module")
def model(spark):
    documents_df, labels_df = make_labelled_documents(spark, range(400))
    edge_case_labels_df = table(
        spark,
        "doc_id long, toxic int",
        [(None, 1), (1, None), (2, 7), (5, 1), (9001, 0), (9005, 0)],
    )
    return fit_toxicity(
        documents_df.union(documents(spark, edge_case_rows())),
        labels_df.union(edge_case_labels_df),
    )


def test_classifies_unseen_documents_correctly(spark, model):
    scored = score_toxicity(
        make_labelled_documents(spark, range(1000, 1200))[0], model
    ).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in scored)


def test_detects_toxicity_at_end_of_long_text_ignoring_case_and_punctuation(
    spark, model
):
    long_text = prose(30_000, 1)
    rows = [
        (1, long_text),
        (
            2,
            f"{long_text} GRUBWIT, ka lo (Snarfle) mi ne ru sa dolk! te vo an is or ul blerch.",
        ),
    ]
    assert [
        row.doc_id for row in drop_toxic(documents(spark, rows), model).collect()
    ] == [1]


def test_edge_case_rows_are_non_toxic_and_unchanged(spark, model):
    edge_case_df = documents(spark, edge_case_rows())
    assert_same_rows(drop_toxic(edge_case_df, model), edge_case_df)
    assert all(
        0 <= row.score < 0.5 for row in score_toxicity(edge_case_df, model).collect()
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("condition", ["false", "toxic = 0"])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, condition):
    documents_df, labels_df = make_labelled_documents(spark, range(30))
    assert (
        drop_toxic(
            documents_df, fit_toxicity(documents_df, labels_df.filter(condition))
        ).count()
        == 30
    )


def test_training_sample_respects_per_class_row_and_byte_limits(spark):
    texts, is_toxic, toxic_rate = toxicity._sample_labelled_texts(
        *make_labelled_documents(spark, range(200)),
        TrainingConfig(30, sample_bytes=9000),
    )
    for label in (False, True):
        class_texts = [text for text, flag in zip(texts, is_toxic) if flag == label]
        assert 0 < len(class_texts) <= 30 and sum(map(len, class_texts)) <= 9000
    assert toxic_rate == pytest.approx(0.2, abs=0.01)


def test_trained_dictionary_does_not_bias_compression_gain_of_unrelated_text():
    clean_dict = toxicity._build_dictionary(
        toxicity._encode_terms(sorted(set(prose(9000, 1).encode().split()))), 8192
    )
    toxic_dict = toxicity._build_dictionary(toxicity._encode_terms([b"grubwit"]), 8192)
    gain_fn = toxicity.CompressionDictionaries(toxic_dict, clean_dict, 8).gain_meter()
    assert (
        4096 < len(clean_dict) <= 8192
        and gain_fn(prose(2000, 2).encode()).max() <= 2 < gain_fn(b"ka grubwit lo")[0]
    )


def test_precision_and_recall_on_held_out_sample_documents(spark, sample_tables):
    labels_df = spark.read.parquet(f"{sample_tables.folder}/labels.parquet")
    scored_df = (
        sample_tables.run(queries.toxicity_scores)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, n_predicted, n_toxic = scored_df.agg(
        F.expr("sum(toxic * predicted)"), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert true_positives / n_predicted >= 0.95 and true_positives / n_toxic >= 0.7
