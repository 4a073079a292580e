"""Test alignment against a longest common subsequence (LCS) reference, and scanning on texts with known licenses."""

import textwrap

from hypothesis import given, settings
from hypothesis import strategies as st

from cellfade.llm import queries
from cellfade.llm.license_templates import TEMPLATES
from cellfade.llm.licenses import patience_alignment, scan_licenses, tokenize
from tests.llm.helpers import documents, edge_case_rows, prose

MIT_GRANT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
STATEMENTS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def scan_texts(spark, texts) -> list:
    return scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


def common_subsequence_length(left, right) -> int:
    lengths = [0] * (len(right) + 1)
    for word in left:
        prev_lengths = list(lengths)
        for i, candidate in enumerate(right):
            lengths[i + 1] = max(
                prev_lengths[i] + (word == candidate), prev_lengths[i + 1], lengths[i]
            )
    return lengths[-1]


@settings(database=None)
@given(st.lists(st.sampled_from("abcdefgh")), st.lists(st.sampled_from("abcdefgh")))
def test_alignment_pairs_equal_words_in_order_and_matches_lcs_for_unique_words(
    text, template
):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(patience_alignment(text, text)) == len(text)
    text, template = list(dict.fromkeys(text)), list(dict.fromkeys(template))
    assert len(patience_alignment(text, template)) == common_subsequence_length(
        text, template
    )


def test_tokenize_normalizes_version_numbers():
    assert (
        tokenize("GPLv3, GPL-3.0; LGPL v2.1. Rev 2.05")
        == "gpl 3 gpl 3 lgpl 2.1 rev 2.05".split()
    )


def test_identifies_every_template_with_correct_offsets(spark):
    prefix = f"{prose(300, 1)}\n"
    for template, row in zip(
        TEMPLATES,
        scan_texts(spark, [f"{prefix}{t.text} {prose(50, 2)}" for t in TEMPLATES]),
    ):
        assert (row.license, row.terms, row.coverage) == (
            template.license,
            template.terms,
            1.0,
        )
        assert [row.text[match.start : match.stop] for match in row.matches] == [
            template.text.rstrip(".:")
        ]


def test_matches_edited_and_repeated_notices_without_false_positives(spark):
    edited = (
        MIT_GRANT.replace("this software", "the Widget Kit")
        .replace("merge, ", "")
        .upper()
    )
    interleaved = " ".join(
        f"{word} {prose(5, i)}" for i, word in enumerate(MIT_GRANT.split())
    )
    texts = [
        textwrap.indent(textwrap.fill(edited, 50), " * "),
        f"{MIT_GRANT} {MIT_GRANT} {prose(40_000, 1)} CC BY 4.0",
        MIT_GRANT[: len(MIT_GRANT) // 2],
        interleaved,
        " ".join(reversed(MIT_GRANT.split())),
        "GNU General Public License, version 1. Reserved all rights.",
    ]
    edited_row, multi_match_row, *unmatched_rows = scan_texts(spark, texts)
    assert edited_row.license == "MIT" and 0.9 < edited_row.coverage < 1
    assert [(match.license, match.coverage) for match in multi_match_row.matches] == [
        ("MIT", 1),
        ("MIT", 1),
        ("CC-BY-4.0", 1),
    ]
    assert all(row.matches == [] for row in unmatched_rows)


def test_edge_case_rows_have_no_license(spark):
    rows = scan_licenses(documents(spark, edge_case_rows())).collect()
    assert [(row.license, row.coverage, row.matches) for row in rows] == [
        (None, 0.0, [])
    ] * len(edge_case_rows())
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_detects_declared_licenses_in_sample_documents(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables.folder}/documents.parquet")
    for row in (
        sample_tables.run(queries.license_findings).join(docs, "doc_id").collect()
    ):
        declared_licenses = {
            license_id
            for statement, license_id in STATEMENTS.items()
            if statement in row.text
        }
        assert (
            declared_licenses
            <= {match.license for match in row.matches}
            <= set(STATEMENTS.values())
        )
