"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import joins
from salesmart.operators.graphs import connected_components, compute_path_totals
from salesmart.operators.joins import lookup_join, salted_join
from salesmart.operators.keys import Key, check_keys
from salesmart.operators.latest import deduplicate_by_max
from salesmart.operators.quantiles import exact_quantile
from salesmart.operators.running import with_row_index, running_max, running_sum
from salesmart.operators.spreading import repartition_small_input
from salesmart.session import default_settings
from salesmart.sources.tables import create_literal_df
from tests.compare import assert_rows_equal


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so the small test data stays in multiple partitions."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(9)}"]),
            n,
            rng.randrange(-5, 40),
        )
        for n in range(900)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_running_sum_accumulates_across_range_partitions(spark, many_ranges, skewed):
    df = create_literal_df(spark, skewed, "key string, n int, value int")
    expected = [
        (*row, total)
        for group in group_by_key(skewed).values()
        for row, total in zip(group, itertools.accumulate(value for *_, value in group))
    ]
    assert_rows_equal(
        running_sum(df, "total", F.col("value"), ["n"], ["key"]), expected
    )


def test_running_max_propagates_across_all_null_partitions(spark, many_ranges):
    result = running_max(
        spark.range(400), "mark", F.when(F.col("id").isin(5, 390), F.col("id")), ["id"]
    )
    assert_rows_equal(
        result, [(n, None if n < 5 else 5 if n < 390 else 390) for n in range(400)]
    )


def test_row_index_is_contiguous(spark, many_ranges):
    indexed = with_row_index(spark.range(-9000, 9000, 18), "position", ["id"])
    assert_rows_equal(
        indexed,
        [(value, position) for position, value in enumerate(range(-9000, 9000, 18))],
    )


@pytest.mark.parametrize(
    "fraction, max_group_rows", [(0.95, 100), (0.0, 0), (1.0, 0), (0.5, 10_000)]
)
def test_quantiles_are_exact_for_large_and_small_groups(
    spark, many_ranges, skewed, fraction, max_group_rows
):
    rows = [(key, value + n % 3 / 7) for key, n, value in skewed] + [("single", 2.5)]
    df = create_literal_df(spark, [*rows, ("hot", None)], "key string, value double")
    expected = [
        (key, float(np.quantile([value for _, value in group], fraction)), len(group))
        for key, group in group_by_key(rows).items()
    ]
    assert_rows_equal(
        exact_quantile(
            df, ["key"], "value", fraction, [F.count("*").alias("n")], max_group_rows
        ),
        expected,
    )


def test_deduplicate_by_max_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, None, "z"),
        (1, 2, None),
        (1, 1, "y"),
        (2, None, "a"),
        (2, None, "b"),
        (None, 0, "n"),
    ]
    deduplicated = deduplicate_by_max(
        create_literal_df(spark, rows, "key int, version int, text string"),
        ["key"],
        ["version"],
    )
    assert_rows_equal(deduplicated, [(1, 2, None), (2, None, "b"), (None, 0, "n")])


def test_lookup_join_splits_skewed_partition_when_lookup_cannot_be_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 > 0, NULL, id) AS key", "md5(string(id)) AS payload"
    )
    with default_settings(spark, settings):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert Counter(row["count"] for row in joined.collect()) == {
            54_000: 54_000,
            1: 6_000,
        }
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_balances_partitions_and_matches_unsalted_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "SALT_FROM_BYTES", 0)
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key", "id"
    )
    lookup = spark.range(8000).selectExpr("id AS key", "-id AS label")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, settings):
        joined = salted_join(df, lookup, "key", how)
        rows_per_partition = Counter(
            row[0] for row in joined.select(F.spark_partition_id(), "label").collect()
        )
        assert_rows_equal(joined, df.join(lookup, "key", how).collect())
    assert max(rows_per_partition.values()) < 0.25 * rows_per_partition.total()


@pytest.mark.parametrize(
    "rows, tasks", [(100, 1), (250, 2), (10**12, 1)], ids=["tiny", "small", "huge"]
)
def test_repartitions_only_input_that_underutilizes_cores(spark, rows, tasks):
    assert (
        repartition_small_input(
            spark.range(0, rows, numPartitions=1), bytes_per_task=1000
        ).rdd.getNumPartitions()
        == tasks
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(200), 200)
    star_edges = [(999, leaf) for leaf in range(300, 400)]
    edges = [
        *itertools.pairwise(chain),
        *star_edges,
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = (
        [(n, 0) for n in range(1, 200)]
        + [(n, 300) for n in (*range(301, 400), 999)]
        + [(601, 600)]
    )
    assert_rows_equal(
        connected_components(create_literal_df(spark, edges, "a int, b int")), expected
    )


@pytest.mark.parametrize(
    "edges, expected",
    [
        ([(1, 1), (2, None)], []),
        ([(2, 1), (1, 2), (2, 1)], [(2, 1)]),
        ([(3, 1), (3, 2)], [(2, 1), (3, 1)]),
        ([(3, 2), (3, 2), (2, 1)], [(2, 1), (3, 1)]),
    ],
    ids=["no_links", "repeated_link", "fork", "chain"],
)
def test_connected_components_returns_one_row_per_non_root_node(spark, edges, expected):
    assert_rows_equal(
        connected_components(create_literal_df(spark, edges, "a int, b int")), expected
    )


def totals_by_matrix_powers(edges, roots, num_nodes):
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    powers = np.array(
        list(itertools.accumulate([adjacency] * 2 * num_nodes, np.matmul))
    )
    for root, target in itertools.product(roots, range(num_nodes)):
        walks = powers[:, root, target]
        if walks.any():
            yield root, target, int(walks.nonzero()[0][0]) + 1, (
                None if walks[num_nodes:].any() else float(walks.sum())
            )


@pytest.mark.parametrize(
    "nodes, max_stride_growth", [(40, 16), (9, 0)], ids=["doubling", "single steps"]
)
def test_path_totals_with_shared_nodes_and_cycles(spark, nodes, max_stride_growth):
    rng = random.Random(4)
    edges = {
        (n, n + step): rng.choice([1.0, 1.5, 2.0])
        for n in range(nodes - 4)
        for step in (1, rng.randint(1, 3))
    }
    # Add two cycles: one at the end of the paths and one reachable only from the last root.
    edges |= {
        (nodes - 4, nodes - 5): 1.0,
        (nodes - 1, nodes - 1): 2.0,
        (nodes - 1, 2): 1.0,
    }
    edges = [(*endpoints, weight) for endpoints, weight in edges.items()]
    roots = [0, 3, nodes - 1]
    path_totals = compute_path_totals(
        create_literal_df(spark, edges, "source int, target int, weight double"),
        create_literal_df(spark, [(root,) for root in [*roots, 0]], "source int"),
        max_stride_growth,
    )
    assert_rows_equal(path_totals, totals_by_matrix_powers(edges, roots, nodes))


def test_check_keys_handles_nulls_composite_keys_and_missing_tables(spark):
    tables = {
        "parent": create_literal_df(
            spark, [(1, "a"), (1, "a"), (2, None), (3, "c")], "id bigint, code string"
        ),
        "child": create_literal_df(
            spark,
            [(1, "a"), (1, "b"), (1, "b"), (9, None)],
            "ref smallint, code string",
        ),
    }
    parent_key = Key("parent", ("id", "code"))
    missing_table_key = Key("absent", ("id",))
    keys = [
        parent_key,
        Key("child", ("ref", "code"), parent_key),
        missing_table_key,
        Key("child", ("ref",), missing_table_key),
    ]
    assert_rows_equal(
        check_keys(tables, keys),
        [
            ("parent", "primary_key", "parent(id, code)", 4, 2, 3),
            ("child", "foreign_key", "child(ref, code) -> parent(id, code)", 4, 1, 2),
            ("absent", "primary_key", "absent(id)", 0, 0, 0),
            ("child", "foreign_key", "child(ref) -> absent(id)", 4, 2, 4),
        ],
    )
