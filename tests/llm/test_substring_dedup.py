"""Tests that substring deduplication with a partitioned suffix tree matches a full sliding-window scan."""

import random

import duckdb
import numpy as np

from salesmart.llm import queries, statements, substring_dedup, suffix_trees
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    load_sample_texts,
    make_invalid_key_documents,
)


def test_query_matches_brute_force_and_reference_sql(spark, corpus):
    expected = brute_force.repeated_passages(load_sample_texts(corpus))
    assert_rows_equal(queries.repeated_passage_digests(spark, corpus), expected)
    documents = duckdb.read_parquet(f"{corpus}/documents.parquet")
    assert (
        sorted(
            documents.query("documents", statements.REPEATED_PASSAGE_DIGESTS).fetchall()
        )
        == expected
    )


def test_removes_dense_repeats_across_many_small_prefix_groups(spark):
    rng = random.Random(1)
    texts = {
        rng.getrandbits(40) - 2**39: " ".join(rng.choices("aab", k=rng.randrange(60)))
        for _ in range(200)
    }
    deduped_df = substring_dedup.remove_repeated_passages(
        make_documents_df(spark, texts).repartition(7), 12, group_suffixes=64
    )
    actual = [
        (row.doc_id, row.n_removed, brute_force.sha256(" ".join(row.text.split())))
        for row in deduped_df.collect()
    ]
    assert sorted(actual) == [
        (row[0], *row[2:]) for row in brute_force.repeated_passages(texts, 12)
    ]


def test_extends_skewed_prefixes_until_groups_are_balanced(spark):
    documents_df = make_documents_df(
        spark,
        {doc_id: f"the same four words {prose(doc_id, 2)}" for doc_id in range(8000)},
    )
    keyed_df = documents_df.selectExpr("doc_id AS id", "0 AS variant", "text")
    skewed_prefixes, n_groups = substring_dedup.plan_prefixes(
        keyed_df, 6, group_suffixes=1000
    )
    prefixes = suffix_trees.Suffixes.of(
        keyed_df.toArrow().combine_chunks().to_batches()[0], 6
    ).head
    assert (
        n_groups == 8
        and np.bincount(
            suffix_trees.assign_prefix_groups(prefixes, skewed_prefixes, n_groups)
        ).max()
        < 1600
    )


def test_removes_maximal_spans_and_preserves_surrounding_whitespace(spark):
    texts = {1: "a b c d e", 2: " x\ty a b c d e\n\nz b c d \n"}
    row = (
        substring_dedup.remove_repeated_passages(make_documents_df(spark, texts), 3)
        .filter("doc_id = 2")
        .first()
    )
    assert (row.text, row.n_chars, row.removed_spans) == (
        " x\ty\n\nz \n",
        9,
        [(2, 7), (8, 11)],
    )


def test_duplicate_rows_are_not_deduplicated_against_each_other(spark):
    rows = substring_dedup.remove_repeated_passages(
        make_invalid_key_documents(spark)
    ).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in rows) == [
        (0, 0),
        (0, 60),
        (1, 0),
        (1, 0),
        (1, 0),
    ]
    assert_conflicting_columns_preserved(rows)
