"""Tests that k-d tree shards are balanced, preserve locality and are numbered contiguously."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm import queries, sharding
from salesmart.sources.tables import create_literal_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    load_sample_texts,
    make_invalid_key_documents,
)


def bytes_by_shard(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def test_assigns_every_document_a_slot_in_forty_balanced_shards(spark, corpus):
    encoded = {
        doc_id: (text or "").encode()
        for doc_id, text in load_sample_texts(corpus).items()
    }
    rows = queries.document_shards(spark, corpus).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    slots_by_shard = defaultdict(list)
    for row in sorted(rows):
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(40)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_shard_size = sum(row.size for row in rows) / 40
    max_doc_size = max((row.size for row in rows), default=0)
    assert all(
        abs(bytes_by_shard(rows)[shard] - mean_shard_size) <= max_doc_size
        for shard in range(40)
    )


def test_splits_single_source_duplicates_into_target_size_shards(spark):
    duplicates_df = make_documents_df(spark, dict.fromkeys(range(900), "x" * 84))
    totals = bytes_by_shard(
        sharding.assign_shards(duplicates_df, target_bytes=30_000).collect()
    )
    assert totals == {0: 30_000, 1: 30_000, 2: 30_000}


def test_splits_along_widest_dimension_at_each_level(spark):
    points = [(x * 8 + y, x, y * 0.5) for x in range(8) for y in range(8)]
    grid_df = create_literal_df(spark, points, "doc_id long, x int, y double")
    rows = sharding.assign_shards(
        grid_df, ["x", "y"], shards=4, size=F.lit(1)
    ).collect()
    assert all(row.shard == 2 * (row.x >= 4) + (row.y >= 2) for row in rows)


def test_write_shards_preserves_rows_with_invalid_keys(spark, tmp_path):
    sharded_df = sharding.assign_slots(
        sharding.assign_shards(make_invalid_key_documents(spark), shards=2)
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len({(row.shard, row.slot) for row in rows}) == len(rows) == 5
    assert_conflicting_columns_preserved(rows)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        sharding.assign_shards(make_documents_df(spark, {}), shards=0)
