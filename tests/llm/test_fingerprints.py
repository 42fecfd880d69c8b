"""Tests that the fingerprint match rate estimates weighted Jaccard similarity."""

import statistics

import pytest

from salesmart.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from salesmart.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_invalid_key_documents,
)


def test_similarity_estimates_weighted_jaccard(spark):
    # Frequencies of three terms in the left and right text of each pair.
    frequency_cases = [
        ((1, 1, 1), (1, 1, 0)),
        ((1, 1, 1), (4, 4, 4)),
        ((9, 1, 0), (6, 3, 2)),
        ((50, 0, 0), (45, 0, 0)),
    ]
    texts = {}
    for pair_id in range(400):
        terms = prose(pair_id, 3).split()
        for side, counts in enumerate(frequency_cases[pair_id % 4]):
            texts[2 * pair_id + side] = "".join(
                f"{term} " * count for term, count in zip(terms, counts, strict=True)
            )
    fingerprints = dict(
        fingerprint_documents(make_documents_df(spark, texts)).collect()
    )
    rows = [(n, fingerprints[2 * n], fingerprints[2 * n + 1]) for n in range(400)]
    pairs_df = create_literal_df(spark, rows, "n int, a string, b string")
    estimates = dict(pairs_df.select("n", fingerprint_similarity("a", "b")).collect())
    for case_index in range(4):
        exact, pair_ids = brute_force.weighted_jaccard(
            texts[2 * case_index], texts[2 * case_index + 1]
        ), list(range(case_index, 400, 4))
        assert statistics.mean(estimates[n] for n in pair_ids) == pytest.approx(
            exact, abs=0.02
        )
        assert statistics.variance(estimates[n] for n in pair_ids) == pytest.approx(
            exact * (1 - exact) / 64, rel=0.5
        )


def test_handles_edge_case_texts(spark):
    fingerprints = dict(
        fingerprint_documents(
            make_documents_df(spark, EDGE_CASE_TEXTS), samples=8
        ).collect()
    )
    assert fingerprints.keys() == EDGE_CASE_TEXTS.keys()
    assert (
        fingerprints[-5] == fingerprints[0] == fingerprints[1] == ""
        and fingerprints[2] == fingerprints[3] != fingerprints[6]
        and len(fingerprints[9]) == 32
    )
    pairs_df = create_literal_df(
        spark,
        [("", ""), ("", fingerprints[2]), (fingerprints[9], fingerprints[10])],
        "a string, b string",
    )
    assert [
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ] == [1.0, 0.0, 1.0]


def test_invalid_keys_yield_one_row_per_distinct_document(spark):
    df = make_invalid_key_documents(spark)
    rows = fingerprint_documents(
        df, keep=["doc_id", "variant", "row"], samples=4
    ).collect()
    assert len(rows) == 4 and len({row.fingerprint for row in rows}) == 3
    assert {row[1:3] for row in rows} == {("variant", "row")}
    assert fingerprint_documents(df.limit(0), samples=4).collect() == []
