"""Tests that source mixes meet their targets and quota splitting distributes blocks like a random shuffle."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from salesmart.llm import mixing, queries
from salesmart.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    load_sample_texts,
    make_invalid_key_documents,
)


def assert_meets_mix_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    for source, target in brute_force.mix_targets(sizes, weights, 1.5, 2).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_query_covers_every_document_and_meets_targets(spark, corpus):
    rows = queries.source_mix_accounts(spark, corpus).collect()
    sizes = [
        (doc_id, len(brute_force.words(text)))
        for doc_id, text in load_sample_texts(corpus).items()
    ]
    assert sorted(row[:2] for row in rows) == sorted(sizes)
    assert_meets_mix_targets(rows)


def test_mix_matches_summary_regardless_of_partitioning(spark):
    counts = {"Z": 3, "a": 300, "é": 40, "😀": 25, "￿": 10, None: 30}
    rows = [
        (source, prose(i, 1 + i % 17))
        for source, count in counts.items()
        for i in range(count)
    ]
    df = make_documents_df(
        spark,
        [
            (doc_id, text, source)
            for doc_id, (source, text) in enumerate([*rows, ("void", None)])
        ],
    )
    weights_df = mixing.round_robin_weights(df, [5, 2, 1])
    plan, repartitioned_plan = (
        mixing.plan_mix(input_df, weights_df, 1.5, block_words=32)
        for input_df in (df, df.repartition(3))
    )
    summary_rows = mixing.summarize_mix(plan).collect()
    mixed_rows = mixing.apply_mix(df, repartitioned_plan).collect()
    assert_meets_mix_targets(summary_rows)
    assert Counter(row.doc_id for row in mixed_rows) == {
        row.doc_id: row.taken // row.size for row in summary_rows if row.taken
    }
    words_per_shard = [
        sum(len(row.text.split()) for row in mixed_rows if row.shard == shard)
        for shard in range(8)
    ]
    assert max(words_per_shard) < 1.3 * min(words_per_shard)


def test_split_quotas_assigns_each_block_once_and_balances_shards(spark):
    quotas = {"a": 70_000, "b": 29_000, "c": 1, None: 999}
    rows = mixing.split_quotas(
        create_literal_df(spark, quotas.items(), "source string, blocks long"),
        shards=150,
    ).collect()
    source_offsets = Counter()
    shard_totals = Counter()
    for row in sorted(rows, key=lambda row: row.shard):
        assert row.start == source_offsets[row.source]
        source_offsets[row.source] += row.held
        shard_totals[row.shard] += row.held
    assert (
        source_offsets == quotas
        and set(shard_totals) == set(range(150))
        and set(shard_totals.values()) == {666, 667}
    )
    variance = (
        sum((row.held - 70_000 / 150) ** 2 for row in rows if row.source == "a") / 150
    )
    assert variance == pytest.approx(667 * 0.7 * 0.3, rel=0.35)


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = mixing.sample_hypergeometric(
        *(F.lit(count).cast("long") for count in (20, 7, 15)), F.col("id")
    )
    observed_counts = dict(
        spark.range(40_000)
        .select(sample_col.alias("won"))
        .groupBy("won")
        .count()
        .collect()
    )
    expected_pmf = {
        k: math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15)
        for k in range(2, 8)
    }
    assert {k: count / 40_000 for k, count in observed_counts.items()} == pytest.approx(
        expected_pmf, abs=0.01
    )


def test_rows_with_invalid_keys_are_sampled_at_most_twice(spark):
    weights_df = create_literal_df(
        spark, [("web", 1), (None, 1), ("absent", 9)], "source string, weight int"
    )
    df = make_invalid_key_documents(spark)
    rows = mixing.apply_mix(
        df, mixing.plan_mix(df, weights_df, total_share=5)
    ).collect()
    assert Counter(row[:2] for row in rows) == {
        (1, prose(1, 60)): 4,
        (1, prose(2, 60)): 2,
        (None, prose(1, 60)): 2,
    }
    assert_conflicting_columns_preserved(rows)
