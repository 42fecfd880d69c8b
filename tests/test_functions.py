"""Test strict cell parsing, hierarchy ID decoding, order calculations and other column functions."""

import datetime
import random
from decimal import Decimal

import pytest

from salesmart.functions import cells, hierarchy, money
from salesmart.functions.dates import fiscal_year
from salesmart.functions.fingerprints import fingerprint
from salesmart.functions.statistics import sample_std
from salesmart.sources.tables import create_literal_df
from tests.compare import assert_rows_equal
from tests.odd_tables import UUID, make_source_df

# Each case is (cell type, valid inputs mapped to parsed values, synthetic invalid inputs that must be rejected).
CELL_PARSING_CASES = [
    (
        cells.SMALLINT,
        {"-32768": -32768, "007": 7},
        ["32768", "1.0", " 1", "1\n", "+1", "", "١"],
    ),
    (cells.BIGINT, {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "1e3"]),
    (
        cells.exact_decimal(8, 2),
        {
            ".50": Decimal("0.5"),
            "-3": Decimal(-3),
            "1.2300": Decimal("1.23"),
            "999999.99": Decimal("999999.99"),
        },
        ["1.234", "1000000", ".", "-", "1e2", "1,5"],
    ),
    (
        cells.FINITE_DOUBLE,
        {"1e-05": 1e-05, "-.5": -0.5},
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", "null"],
    ),
    (cells.FLAG, {"0": False, "1": True}, ["true", "2", "01"]),
    (
        cells.DATE,
        {"2024-02-29": datetime.date(2024, 2, 29)},
        ["2023-02-29", "2024-2-9", "2024", "0000-01-01"],
    ),
    (
        cells.TIMESTAMP,
        {
            "2013-10-20 00:30:00.999999999": datetime.datetime(
                2013, 10, 20, 0, 30, 0, 999999
            )
        },
        [
            "2013-10-20",
            "2013-10-20T00:30:00",
            "2013-10-20 24:00:00",
            "2013-10-20 00:30:00Z",
            "2013-10-20 00:30:00.",
        ],
    ),
    (cells.TIME_OF_DAY, {"07:00:00.0000000": "07:00:00"}, ["7:00", "25:00:00"]),
    (
        cells.UUID,
        {UUID: UUID.lower(), f"{{{UUID}}}": UUID.lower()},
        [f"{UUID}}}", UUID[:-1], UUID.replace("-", "")],
    ),
    (cells.PADDED_TEXT, {" a  ": " a", "   ": "", "": ""}, []),
]


@pytest.mark.parametrize(
    "cell, readable, unreadable",
    CELL_PARSING_CASES,
    ids=[cell.spark_type for cell, *_ in CELL_PARSING_CASES],
)
def test_cells_parse_valid_input_and_return_null_otherwise(
    spark, cell, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    input_df = create_literal_df(spark, [(text,) for text in expected], "text string")
    assert_rows_equal(
        input_df.selectExpr("text", cell.read_sql("text")), expected.items()
    )


def encode(steps):
    bits = ""
    for value, separator in steps:
        pattern, offset = next(
            item for item in reversed(hierarchy.STEP_CODES.items()) if item[1] <= value
        )
        value_bits = iter(f"{value - offset:0{pattern.count('v')}b}")
        marker_bits = {"-": "0", "T": "01"[separator == "/"]}
        bits += "".join(
            next(value_bits) if char == "v" else marker_bits.get(char, char)
            for char in pattern
        )
    bits += "0" * (-len(bits) % 8)
    return f"{int(bits, 2):0{len(bits) // 4}X}"


def test_hierarchy_id_round_trip(spark):
    rng = random.Random(1)
    paths = [[(value, "/")] for value in range(1104)]
    for depth in range(1, 60):
        steps = [
            (rng.choice([0, 3, 4, 15, 16, 79, 80, 1103]), rng.choice("//."))
            for _ in range(depth)
        ]
        paths.append([*steps, (1, "/")])
    expected = [
        (
            encode(steps),
            "/" + "".join(f"{value}{separator}" for value, separator in steps),
        )
        for steps in paths
    ]
    nodes_df = create_literal_df(spark, [row[:1] for row in expected], "node string")
    assert_rows_equal(nodes_df.select("node", hierarchy.node_path("node")), expected)


def test_node_path_handles_valid_truncated_and_malformed_hierarchy_ids(spark):
    paths = {
        "6AC0": "/2/1/",
        "7ad6b0": "/3/1/1/1/",
        "": "/",
        None: "/",
        "40": "/0/",
        "80": "/",
        "54": "/1.",
        "F0": "/",
    }
    paths |= dict.fromkeys(["5", "0x58", "58\n ", "zz"])
    nodes_df = create_literal_df(spark, [(node,) for node in paths], "node string")
    assert_rows_equal(
        nodes_df.select("node", hierarchy.node_path("node")), paths.items()
    )


def test_hierarchy_levels_parents_and_ancestors(spark):
    paths_df = create_literal_df(
        spark, [("/",), ("/1/2.3/",), ("/1/2.",), (None,)], "path string"
    )
    hierarchy_cols = (
        hierarchy.path_level("path"),
        hierarchy.parent_path("path"),
        hierarchy.ancestor_paths("path"),
    )
    expected = [
        (0, None, []),
        (2, "/1/", ["/", "/1/"]),
        (1, "/1/", ["/", "/1/"]),
        (None, None, None),
    ]
    assert_rows_equal(paths_df.select(*hierarchy_cols), expected)


def test_discounted_total_avoids_double_rounding(spark):
    # The first order totals 0.00004999. Rounding to six decimal places first would incorrectly produce 0.0001.
    order_lines = [
        dict(salesorderid=1, unitprice="0.0001", unitpricediscount="0.5001"),
        dict(salesorderid=2, unitprice="0.0001", unitpricediscount="0.5", orderqty=-1),
    ]
    totals_df = (
        make_source_df(spark, "sales_order_detail", order_lines)
        .groupBy("salesorderid")
        .agg(money.discounted_total())
    )
    assert_rows_equal(totals_df, [(1, Decimal(0)), (2, Decimal("-0.0001"))])


def test_fiscal_year_starts_on_july_first(spark):
    timestamps = [
        "2012-06-30 23:59:59",
        "2012-07-01 00:00:00",
        "2012-08-31 00:00:00",
        None,
    ]
    orders_df = make_source_df(
        spark,
        "sales_order_header",
        [dict(salesorderid=1, orderdate=ts) for ts in timestamps],
    )
    assert_rows_equal(
        orders_df.select(fiscal_year("orderdate")), [(2012,), (2013,), (2013,), (None,)]
    )


def test_sample_std_is_exactly_zero_for_constant_values(spark):
    assert (
        spark.range(0, 1000, 1, 7)
        .selectExpr("0.1D AS value")
        .agg(sample_std("value"))
        .first()[0]
        == 0.0
    )


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    distinct_rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    df = create_literal_df(spark, distinct_rows * 2, "first string, second string")
    assert df.select(*fingerprint(df.columns)).distinct().count() == len(distinct_rows)
