"""Tests for building, validating and backfilling the sales tables."""

import dataclasses
from datetime import date
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from salesmart.plans import sales_job
from salesmart.queries import QUERIES
from salesmart.sales import models
from salesmart.sinks.catalog import Database
from salesmart.sources.tables import get_table_path
from salesmart.warehouse.model import Warehouse
from tests.catalogs import unregister_tables
from tests.compare import assert_rows_equal
from tests.odd_tables import write_tables


def make_orders_warehouse(spark, data_dir, *order_dates):
    rows = [
        dict(salesorderid=n, modifieddate=day, orderdate=day, productid=1, totaldue=5)
        for n, day in enumerate(order_dates)
    ]
    return Warehouse.in_folder(
        spark, write_tables(data_dir, sales_order_header=rows, sales_order_detail=rows)
    )


@pytest.mark.parametrize("new_session", [False, True])
def test_failed_model_and_downstream_tables_are_unchanged_until_rerun(
    spark, tmp_path, monkeypatch, new_session
):
    database = Database(spark, "resumed_models", tmp_path / "tables")
    sales_job.build_models(
        make_orders_warehouse(spark, tmp_path / "old", "2013-01-01"), database
    )
    updated_warehouse = make_orders_warehouse(
        spark, tmp_path / "new", "2013-01-01", "2013-02-01"
    )

    failing_model = dataclasses.replace(
        models.ORDER_DETAIL_STAGING,
        source=lambda w: w.order_lines().filter("1 / (orderqty - 1) > 0"),
    )
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(
            sales_job, "STAGING", (models.ORDER_HEADER_STAGING, failing_model)
        )
        sales_job.build_models(updated_warehouse, database)
    table_names = [
        "salesorderheader",
        "territory_details",
        "salesorderdetail",
        "monthly_order_average",
    ]
    assert [database.table(name).count() for name in table_names] == [2, 2, 1, 1]

    if new_session:
        unregister_tables(spark, database.name)
    sales_job.build_models(updated_warehouse, database)
    assert (
        spark.catalog.getTable("resumed_models.salesorderheader").description
        == models.ORDER_HEADER_STAGING.description
    )
    assert [database.table(name).count() for name in table_names] == [2, 2, 2, 2]
    assert (database.root / "salesorderheader").version_numbers() == [1, 2]


def test_rerun_with_different_input_rebuilds_tables_from_failed_run(
    spark, tmp_path, monkeypatch
):
    database = Database(spark, "redirected_models", tmp_path / "tables")
    failing_model = dataclasses.replace(
        models.ORDER_DETAIL_STAGING,
        source=lambda w: w.order_lines().filter("1 / (orderqty - 1) > 0"),
    )
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(
            sales_job, "STAGING", (models.ORDER_HEADER_STAGING, failing_model)
        )
        sales_job.build_models(
            make_orders_warehouse(spark, tmp_path / "first try", "2013-01-01"), database
        )
    sales_job.build_models(
        make_orders_warehouse(
            spark, tmp_path / "second try", "2013-01-01", "2013-02-01"
        ),
        database,
    )
    assert [
        database.table(name).count()
        for name in ("salesorderheader", "territory_details")
    ] == [2, 2]


def test_build_stores_duplicate_keys_and_descriptions(spark, odd_dir):
    QUERIES["sales_models_build"](spark, odd_dir)
    assert_rows_equal(
        spark.table("sales_models.salesorderheader_repeated_keys"), [(1, 4)]
    )
    assert_rows_equal(
        spark.table("sales_models.salesorderdetail_repeated_keys"), [(1, 1, 3)]
    )
    for model in (*models.STAGING, *models.SUMMARIES):
        assert (
            spark.catalog.getTable(f"sales_models.{model.name}").description
            == model.description
        )
        assert {
            c.name: c.description
            for c in spark.catalog.listColumns(f"sales_models.{model.name}")
        } == model.columns


def test_column_tests_pass_on_clean_data_and_fail_on_dirty_data(
    spark, odd_dir, tmp_path
):
    clean = make_orders_warehouse(spark, tmp_path, "2013-01-01")
    dirty = Warehouse.in_folder(spark, odd_dir)
    assert models.ColumnTests(lambda model: model.source(clean)).passed
    assert not models.ColumnTests(lambda model: model.source(dirty)).passed


def test_backfill_overwrites_exactly_the_requested_date_range(spark, tmp_path):
    staging_dir = str(tmp_path / "staged")
    initial_warehouse = make_orders_warehouse(
        spark,
        tmp_path / "before",
        "2013-01-31 23:59:59",
        "2013-02-01",
        "2013-03-05",
        "2013-04-01",
    )
    sales_job.backfill(
        initial_warehouse, staging_dir, date(2013, 1, 1), date(2013, 5, 1)
    )
    updated_warehouse = make_orders_warehouse(
        spark,
        tmp_path / "after",
        "2013-03-05",
        "2013-03-05",
        "2013-04-01",
        "2013-04-01",
    )
    for _ in range(2):
        sales_job.backfill(
            updated_warehouse, staging_dir, date(2013, 2, 1), date(2013, 4, 1)
        )
    expected = [
        (date(2013, month, 1), n, n, Decimal(5 * n), Decimal(n))
        for month, n in ((1, 1), (3, 2), (4, 1))
    ]
    assert_rows_equal(
        sales_job.summarize_backfill_by_month(spark, staging_dir), expected
    )


def test_backfill_rejects_partial_months(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="first of a month"):
        sales_job.backfill(
            Warehouse.in_folder(spark, odd_dir),
            str(tmp_path),
            date(2013, 1, 15),
            date(2013, 2, 1),
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_data_dictionary_profiles_every_column(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for name, model in (
        ("sales_order_header", models.ORDER_HEADER_STAGING),
        ("sales_order_detail", models.ORDER_DETAIL_STAGING),
    ):
        table = pq.read_table(get_table_path(data_dir, name))
        for position, column in enumerate(table.column_names, start=1):
            values = table[column]
            max_length = (
                pc.max(pc.utf8_length(values)).as_py()
                if values.type == "string"
                else None
            )
            expected.append(
                (
                    name,
                    column,
                    position,
                    len(table),
                    values.null_count,
                    max_length,
                    model.columns[column],
                )
            )
    assert_rows_equal(QUERIES["order_data_dictionary"](spark, data_dir), expected)
