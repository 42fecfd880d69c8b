"""Tests for language identification, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.llm import language, queries
from salesmart.sources.tables import create_literal_df, get_table_path
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_invalid_key_documents,
)


def test_predicts_language_of_held_out_documents(spark, corpus):
    ground_truth = {
        row["doc_id"]: row
        for row in pq.read_table(get_table_path(corpus, "documents")).to_pylist()
    }
    rows = queries.predicted_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(ground_truth)
    for row in rows:
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, ground_truth[row.doc_id]["text"] or ""))
        )
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id]["lang"]
        for row in rows
        if row.held_out and row.lang_pred != "und"
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def generate_synthetic_text(lang_index, rng, n_words=300):
    """Generate text in a synthetic language. Each language has a disjoint six-letter alphabet."""
    alphabet = [chr(0x4E00 + 6 * lang_index + offset) for offset in range(6)]
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(n_words))


def test_corrects_for_false_positives_with_many_languages_in_undersized_filters(spark):
    rng = random.Random(1)
    rows = [
        (f"l{n}", generate_synthetic_text(n, rng, 5000 if n == 0 else 60))
        for n in range(11)
    ] + [(None, "x"), ("mute", "1 2")]
    filters = language.train_language_filters(
        create_literal_df(spark, rows, "lang string, text string"), bits_per_gram=1
    )
    assert (
        sorted(filters.languages) == sorted(f"l{n}" for n in range(11))
        and filters.languages[0] == "l0"
    )
    random_hashes = (
        np.random.default_rng(1).integers(0, 2**63, 50_000).astype(np.uint64)
    )
    observed_rates = np.unpackbits(
        filters.masks(random_hashes), axis=1, bitorder="little"
    ).mean(axis=0)[:11]
    assert (
        observed_rates == pytest.approx(filters.false_positive_rates, abs=0.01)
        and observed_rates[0] > 0.4
    )

    unknown_text = " ".join(generate_synthetic_text(n, rng) for n in range(20, 60))
    predictions, scores = filters.predict(
        pa.array([*(generate_synthetic_text(n, rng) for n in range(11)), unknown_text])
    )
    assert (
        predictions.to_pylist()[:11] == [f"l{n}" for n in range(11)]
        and scores[11].as_py() < 0.15
    )


def test_predicts_undetermined_without_training_labels(spark):
    df = make_invalid_key_documents(spark)
    rows = language.identify_languages(
        df, language.train_language_filters(df)
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * 5
    assert_conflicting_columns_preserved(rows)
