"""Tests comparing the jobs over all 68 extracts with a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from salesmart.functions import cells
from salesmart.queries import QUERIES
from salesmart.session import map_concurrently
from salesmart.sources.tables import read_table
from salesmart.warehouse import extracts, records
from salesmart.warehouse.layouts import LAYOUTS, get_declared_keys
from tests.compare import assert_rows_equal
from tests.odd_tables import make_source_df, make_landing_rows
from tests.plain_extracts import judged_records, parse_quoted_records


@pytest.fixture(scope="module")
def valid(spark, sample_dir):
    """Return the valid records by extract name. Unquoted extracts are verified against SQL elsewhere."""

    def load_unquoted_extract(name):
        rows = (
            extracts.valid_rows(read_table(spark, sample_dir, "landing_lines"), name)
            .toArrow()
            .to_pylist()
        )
        return name, [
            row | {"origin": (row["file_name"], row["line_no"])} for row in rows
        ]

    records_by_extract = judged_records(sample_dir)
    quoted = {
        name: [
            record
            for record in records_by_extract[name]
            if record["outcome"] == "valid"
        ]
        for name in records.QUOTED_EXTRACTS
    }
    return quoted | dict(
        map_concurrently(spark, load_unquoted_extract, LAYOUTS.keys() - quoted.keys())
    )


def get_column_values(record, columns):
    return tuple(record[column] for column in columns)


def get_latest_records(valid_records, name):
    sorted_records = sorted(
        valid_records[name],
        key=lambda record: (record["modifieddate"], record["origin"]),
    )
    return {
        get_column_values(record, LAYOUTS[name].key): record
        for record in sorted_records
    }


def test_parse_records_handles_random_quoting_across_block_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(records, "_BLOCK_LINES", 4)
    rng = random.Random(1)
    # Fuzz the parser with synthetic files containing unbalanced quotes, tabs and line endings.
    alphabet = '""\ta\\é\r'
    files = {
        f"{n}.csv": [
            "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(n)
        ]
        for n in range(1, 60)
    }
    landing_rows = [
        row
        for name, lines in files.items()
        for row in make_landing_rows("Shift", *lines, file_name=name)
    ]
    parsed = records.parse_records(
        make_source_df(spark, "warehouse_lines", landing_rows), ["Shift"]
    )
    cells_sql = f"if(flaw IS NULL, {records.split_cells_sql('Shift')}, NULL)"
    actual = parsed.selectExpr("file_name", "line_no", "multi_line", cells_sql)
    assert_rows_equal(
        actual,
        [
            (name, *record)
            for name, lines in files.items()
            for record in parse_quoted_records(lines)
        ],
    )


def test_quoted_extract_load_counts_match_reference(spark, sample_dir, valid):
    expected = []
    for name in records.QUOTED_EXTRACTS:
        all_records, layout = judged_records(sample_dir)[name], LAYOUTS[name]
        outcomes = Counter(record["outcome"] for record in all_records)
        values = [
            (row[column], layout.fields[column].cell)
            for row in valid[name]
            for column in layout.stored_columns
        ]
        char_count = sum(
            len(value or "")
            for value, cell_type in values
            if cell_type in (cells.TEXT, cells.PADDED_TEXT)
        )
        counts = (
            len(all_records),
            sum(row["spans"] for row in all_records),
            *get_column_values(outcomes, ["malformed", "rule", "valid"]),
        )
        expected.append(
            (name, *counts, sum(value is None for value, _ in values), char_count)
        )
    assert_rows_equal(QUERIES["load_quoted_extracts"](spark, sample_dir), expected)
    assert (
        "5 shipped"
        in spark.table("sales.salesorderheader").schema["status"].metadata["comment"]
    )


def test_all_declared_keys_are_checked(spark, sample_dir, valid):
    expected = []
    for key in get_declared_keys(LAYOUTS):
        key_counts = Counter(
            get_column_values(record, key.columns) for record in valid[key.table]
        )
        if key.parent:
            parent_records = get_latest_records(valid, key.parent.table)
            violations = [
                count
                for value, count in key_counts.items()
                if None not in value and value not in parent_records
            ]
        else:
            violations = [count for count in key_counts.values() if count > 1]
        columns = ",".join(key.columns).replace("documentnode", "doc")
        constraint = (key.table, key.kind, columns, key.parent and key.parent.table)
        expected.append(
            (
                *constraint,
                key_counts.total(),
                len(violations),
                sum(violations),
                "violated" if violations else "holds",
            )
        )
    assert_rows_equal(QUERIES["installed_key_checks"](spark, sample_dir), expected)


def test_consistent_warehouse_excludes_orphans_and_their_dependents(
    spark, sample_dir, valid
):
    @cache
    def classify_records(name):
        foreign_keys = [
            key
            for key in get_declared_keys(LAYOUTS)
            if key.table == name and key.parent
        ]

        def get_status(record):
            references = [
                (key.parent.table, get_column_values(record, key.columns))
                for key in foreign_keys
            ]
            parent_statuses = {
                classify_records(parent).get(value)
                for parent, value in references
                if None not in value
            }
            return (
                "orphan"
                if None in parent_statuses
                else "dependent" if parent_statuses - {"published"} else "published"
            )

        return {
            value: get_status(record)
            for value, record in get_latest_records(valid, name).items()
        }

    expected = []
    for name in LAYOUTS:
        counts = get_column_values(
            Counter(classify_records(name).values()),
            ["orphan", "dependent", "published"],
        )
        expected.append(
            (name, len(valid[name]), len(valid[name]) - sum(counts), *counts)
        )
    assert_rows_equal(
        QUERIES["publish_consistent_warehouse"](spark, sample_dir), expected
    )


def test_product_reorder_list_matches_reference(spark, sample_dir, valid):
    on_hand = Counter()
    on_order = Counter()
    offers = defaultdict(list)
    active_vendors = {
        vendor
        for (vendor,), record in get_latest_records(valid, "Vendor").items()
        if record["activeflag"]
    }
    for (product, _), record in get_latest_records(valid, "ProductInventory").items():
        on_hand[product] += record["quantity"]
    for (product, vendor), record in get_latest_records(valid, "ProductVendor").items():
        on_order[product] += record["onorderqty"] or 0
        offers[product] += [
            (record["standardprice"], record["averageleadtime"], vendor)
        ] * (vendor in active_vendors)
    expected = []
    for (product,), record in get_latest_records(valid, "Product").items():
        if on_hand[product] <= record["reorderpoint"]:
            price, lead_time, vendor = min(offers[product], default=(None, None, None))
            stock = (
                on_hand[product],
                on_order[product],
                on_hand[product] < record["safetystocklevel"],
            )
            action = "make" if record["makeflag"] else "buy"
            expected.append(
                (
                    product,
                    record["name"],
                    action,
                    record["reorderpoint"],
                    *stock,
                    vendor,
                    price,
                    lead_time,
                )
            )
    assert expected
    assert_rows_equal(QUERIES["product_reorder_list"](spark, sample_dir), expected)
