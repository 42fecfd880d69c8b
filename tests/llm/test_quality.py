"""Tests for quality metrics, checked against brute force, and for host-level filtering."""

import random

import pytest

from salesmart.llm import quality, queries
from salesmart.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    load_sample_texts,
    make_invalid_key_documents,
)


def test_metrics_match_brute_force(spark, corpus):
    rows = queries.quality_verdicts(spark, corpus).collect()
    expected = [
        (doc_id, *brute_force.quality_counts(text))
        for doc_id, text in load_sample_texts(corpus).items()
    ]
    assert sorted(row[:6] for row in rows) == sorted(expected)
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.host_failure_rate <= 0.5)


def test_counts_words_in_overlapping_repeated_ngrams(spark):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=doc_id // 3)) for doc_id in range(200)
    }
    for row in quality.add_quality_metrics(make_documents_df(spark, texts)).collect():
        assert row.n_repeat_words == brute_force.quality_counts(row.text)[-1]


def test_rejects_high_failure_rate_host_unless_sample_is_small(spark):
    # (passing, failing) document counts per host; failing documents are synthetic, symbol-heavy text.
    host_counts = {f"good{n}": (40 - n, n) for n in range(12)} | {
        "spam": (10, 30),
        "unlucky": (1, 2),
        None: (5, 0),
    }
    passing_text = prose(1, 30)
    failing_text = prose(1, 30).replace(" ", "$$$ ")
    rows = [
        (text, host)
        for host, (n_passing, n_failing) in host_counts.items()
        for text in [passing_text] * n_passing + [failing_text] * n_failing
    ]
    results = quality.apply_quality_rules(
        quality.add_quality_metrics(
            make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
        )
    ).collect()
    assert {row.source for row in results if not row.kept} == {"spam"}
    assert not any(row.kept for row in results if row.source == "spam")


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    host_params = [(rng.randint(5, 60), rng.betavariate(2, 8)) for _ in range(4000)]
    host_counts = [
        (count, sum(rng.random() < rate for _ in range(count)))
        for count, rate in host_params
    ]
    prior = quality.fit_beta_prior(
        create_literal_df(spark, host_counts, "documents long, failures long")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)


def test_preserves_input_columns_with_invalid_keys(spark):
    df = make_invalid_key_documents(spark).selectExpr(
        "*", "'own' AS n_words", "'own' AS kept"
    )
    rows = quality.drop_rejected(df).collect()
    assert [(row.n_words, row.kept) for row in rows] == [("own", "own")] * 4
    assert_conflicting_columns_preserved(rows)
