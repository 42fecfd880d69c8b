"""Tests that the LSH forest finds the same near-duplicate groups as an all-pairs comparison."""

import random

import duckdb
import numpy as np
import pyarrow as pa

from salesmart.llm import near_duplicates, queries, statements
from salesmart.llm.lsh_forest import LSHForest
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    replace_words,
    prose,
    make_invalid_key_documents,
)


def test_query_matches_reference_sql(spark, corpus):
    documents = duckdb.read_parquet(f"{corpus}/documents.parquet")
    expected = documents.query(
        "documents", statements.NEAR_DUPLICATE_DOCUMENTS
    ).fetchall()
    assert_rows_equal(queries.near_duplicate_documents(spark, corpus), expected)


def generate_edge_cases():
    rng = random.Random(1)
    for seed in range(40):
        # Sharing 85 of 100 shingles meets the threshold; sharing 84 does not.
        yield from (prose(seed, 104), prose(seed, 89 - seed % 2))
    chain = prose("chain", 900).split()
    yield from (" ".join(chain[start : start + 104]) for start in range(0, 400, 8))
    # Each variant is a near-duplicate of its original, but rarely of another variant.
    for seed, include_original in (("star", True), ("hollow star", False)):
        original = prose(seed, 140)
        yield from [original] * include_original
        yield from (
            replace_words(original, *rng.sample(range(140), 2), mark=str(n))
            for n in range(120)
        )
    # Many texts share a long passage, but only some pairs are near-duplicates.
    for seed in range(150):
        text = f"{prose('passage', 130)} {prose(seed + 1000, 45)}"
        yield from [text, replace_words(text, 140, 160)][: 1 + (seed % 5 == 0)]
    yield from [prose("copied", 50)] * 200
    yield from EDGE_CASE_TEXTS.values()


def test_groups_match_brute_force_on_edge_cases(spark):
    texts = list(generate_edge_cases())
    random.Random(2).shuffle(texts)
    texts = dict(enumerate(texts))
    groups_df = near_duplicates.near_duplicate_groups(
        make_documents_df(spark, texts), LSHForest(threshold=0.85), block_texts=16
    )
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(texts, 85))


def test_finds_pairs_dominated_by_widely_shared_passage(spark):
    # Each pair shares 120 of 140 shingles, all from the common passage. Its unique shingles are chosen to
    # change most of its LSH paths, so that the other documents with that passage sort between the two.
    forest = LSHForest(threshold=0.85)
    texts = []
    expected_pairs = []
    for passage in (prose("passage", 124), prose("another", 124)):
        variants = [f"{passage} {prose(seed, 10)}" for seed in range(100_000, 104_000)]
        signature_batches = forest.sign(
            [pa.record_batch({"key": range(4001), "text": [passage, *variants]})]
        )
        labels = b"".join(
            pa.Table.from_batches(signature_batches)["labels"].to_pylist()
        )
        paths = np.frombuffer(labels, np.uint8).reshape(-1, forest.trees, forest.depth)
        prefix_differs = (paths[1:] != paths[0])[:, :, :12].any(axis=2)
        first = prefix_differs.sum(axis=1).argmax()
        second = (prefix_differs | prefix_differs[first]).sum(axis=1).argmax()
        expected_pairs.append((len(texts) + 1, len(texts)))
        texts += [
            variants[first],
            variants[second],
            *(f"{passage} {prose(seed, 80)}" for seed in range(20_000)),
        ]
    df = spark.createDataFrame(pa.table({"doc_id": range(len(texts)), "text": texts}))
    groups_df = near_duplicates.near_duplicate_groups(df, forest)
    assert_rows_equal(
        groups_df.filter("NOT kept").select("doc_id", "component_id"), expected_pairs
    )


def test_dense_subtrees_use_longer_prefixes():
    paths = np.array(
        [
            [1, 1, 1, 0],
            [1, 1, 1, 1],
            [1, 1, 1, 2],
            [1, 2, 0, 0],
            [5, 0, 0, 0],
            [5, 1, 0, 0],
        ],
        np.uint8,
    )
    forest = LSHForest(threshold=0.6, depth=4, neighbours=2)
    left, right, depths = forest.candidates(np.zeros(6), paths)
    assert depths.tolist() == [3, 3, 3, 1, 1, 1]
    assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == [
        (0, 1),
        (0, 2),
        (1, 2),
        (1, 3),
        (2, 3),
        (4, 5),
    ]


def test_keeps_one_row_per_group_with_invalid_keys(spark):
    rows = near_duplicates.drop_near_duplicates(
        make_invalid_key_documents(spark)
    ).collect()
    assert len(rows) == 3 and {row[:2] for row in rows} == {
        (1, prose(1, 60)),
        (1, prose(2, 60)),
        (None, None),
    }
    assert_conflicting_columns_preserved(rows)
