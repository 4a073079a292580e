"""End-to-end pipeline tests on a synthetic corpus with known toxic and duplicate content."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cellfade.llm import packing, queries
from cellfade.llm.tokens import ID_TYPE
from cellfade.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm.helpers import documents, edge_case_rows, prose
from tests.llm.test_toxicity import make_labelled_documents


def write_tables(documents_df, labels_df, folder) -> str:
    documents_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    documents_df, labels_df = make_labelled_documents(spark, range(300))
    original = prose(2000, 1001)
    passage = prose(80, 1003)
    duplicate_cases = [
        (1001, original),
        (1002, f"{original} too"),
        (1003, f"{prose(300, 1004)} {passage}"),
    ]
    duplicate_cases += [(1004, f"{passage} {prose(300, 1005)}")]
    corpus_df = documents_df.union(
        documents(spark, [*duplicate_cases, *edge_case_rows()])
    )
    folder = write_tables(corpus_df, labels_df, tmp_path_factory.mktemp("corpus"))
    stage_outputs = {"input": spark.read.parquet(f"{folder}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(spark, list(stage_outputs.values())[-1], folder)
        )
    return stage_outputs


def ids(df) -> set:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_filter_removes_only_expected_content(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == set(range(0, 300, 5))
    assert ids(outputs["toxicity"]) - ids(outputs["near_duplicates"]) == {
        1002,
        9002,
        9003,
    }
    changed_df = (
        outputs["repeated_passages"]
        .exceptAll(outputs["near_duplicates"])
        .select("doc_id", "text", "n_chars")
    )
    assert_same_rows(changed_df, [(1004, prose(300, 1005), len(prose(300, 1005)))])
    assert outputs["repeated_passages"].count() == outputs["near_duplicates"].count()


def test_preserves_document_schema_and_packs_every_mixed_row(outputs):
    assert all(
        df.dtypes == outputs["input"].dtypes
        for name, df in outputs.items()
        if name != "packing"
    )
    assert outputs["mixing"].subtract(outputs["repeated_passages"]).isEmpty()
    assert outputs["mixing"].count() > outputs["mixing"].distinct().count()
    assert_same_rows(
        outputs["packing"].filter("piece = 0").select("doc_id"),
        outputs["mixing"].select("doc_id"),
    )


def test_sequences_contain_every_token_of_mixed_documents(outputs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    texts = [row.text or "" for row in outputs["mixing"].collect()]
    expected = [
        [*encoding.ids, queries.END_ID]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    sequences = [
        np.frombuffer(row.ids, ID_TYPE)
        for row in packing.assemble_sequences(outputs["packing"]).collect()
    ]
    assert np.array_equal(
        np.sort(np.concatenate(sequences)), np.sort(np.concatenate(expected))
    )
    assert max(map(len, sequences)) <= queries.SEQUENCE_TOKENS
    assert outputs["packing"].filter("NOT ids_crc32 <=> crc32(ids)").isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(*make_labelled_documents(spark, []), tmp_path)
    ).isEmpty()
