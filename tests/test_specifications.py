"""Tests that queries expressible in SQL match their SQL specifications."""

import pytest

from salesmart.operators import joins
from salesmart.queries import QUERIES
from salesmart.specifications import load_sql_specifications
from tests.compare import assert_matches_sql

STATEMENTS = load_sql_specifications()
# These queries return one row per column, table, key or report, even when the input is empty.
INVENTORY_QUERIES = {
    "order_data_dictionary",
    "warehouse_install",
    "load_quoted_extracts",
    "installed_key_checks",
    "publish_consistent_warehouse",
    "publish_report_views",
}


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - STATEMENTS.keys() - INVENTORY_QUERIES)
)
def test_queries_without_sql_specification_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", ["refresh_order_totals", "stream_shipped_order_lines"])
def test_queries_match_sql_when_salting_is_forced(
    spark, request, monkeypatch, name, tables
):
    monkeypatch.setattr(joins, "SALT_FROM_BYTES", 0)
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])
