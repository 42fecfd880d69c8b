"""Tests that streaming output is independent of arrival order, batch boundaries, restarts and replays."""

import datetime
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.queries import QUERIES
from salesmart.sinks.folders import HadoopFolder
from salesmart.sources.tables import (
    SCHEMAS,
    create_literal_df,
    read_table_stream,
    get_table_path,
)
from salesmart.specifications import load_sql_specifications
from salesmart.streaming.orders import (
    ORDERS_PER_PARTITION,
    CurrentOrders,
    ShippedLines,
    join_lines_to_windows,
    build_shipping_windows,
)
from salesmart.streaming.prices import LatestChanges, PriceIngest
from salesmart.streaming.tables import RangePartitionedTable
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import make_arrow_table, make_price_bars

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
STREAMED_TABLES = (
    "daily_prices",
    "landing_lines",
    "sales_order_header",
    "sales_order_detail",
)


def add_file(data_dir, table_name, file_stem, arrow_table):
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{file_stem}.parquet")


def remove_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "progress/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_sql_with_out_of_order_data_restarts_and_replay(
    spark, odd_dir, tmp_path, name
):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    for batch_index in range(3):
        for table in SCHEMAS:
            rows = pq.read_table(get_table_path(odd_dir, table))
            if table in STREAMED_TABLES:
                shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
                add_file(
                    data_dir,
                    table,
                    batch_index,
                    rows.take(shuffled_indices[batch_index::3]),
                )
            elif batch_index == 0:
                add_file(data_dir, table, batch_index, rows)
        if batch_index == 2:
            remove_last_commit(job_dir)
        assert_matches_sql(
            QUERIES[name](spark, str(data_dir), str(job_dir)),
            str(data_dir),
            load_sql_specifications()[name],
        )


def test_price_lines_without_valid_date_are_quarantined(spark, odd_dir, tmp_path):
    ingest = PriceIngest(
        read_table_stream(spark, odd_dir, "landing_lines"), str(tmp_path)
    )
    ingest.run()
    assert_rows_equal(
        ingest.quarantine().selectExpr("line_no", "left(line_text, 10)"),
        [(6, "2024-02-30"), (9, "Date,Open,")],
    )


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    for batch_index, bar in enumerate(
        make_price_bars("A", [1.0, 4.0, 9.0], first_day="2024-01-01")
    ):
        add_file(
            tmp_path,
            "daily_prices",
            batch_index,
            make_arrow_table("daily_prices", [bar]),
        )
    job = LatestChanges(
        read_table_stream(spark, str(tmp_path), "daily_prices", batch_bytes=1),
        str(tmp_path / "job"),
    )
    assert job.result().isEmpty()
    assert_rows_equal(
        job.run(),
        [("A", datetime.date(2024, 1, 3), 9.0, datetime.date(2024, 1, 2), 4.0, 5.0)],
    )
    assert len(list((tmp_path / "job/progress/commits").glob("[0-9]"))) == 3


def test_current_orders_stores_one_row_per_order_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    unaffected_partition = tmp_path / "job/result/key_range=5"
    for batch_index, revisions in enumerate(
        [[(1, 1), (5 * ORDERS_PER_PARTITION, 1)], [(1, 3)], [(1, 2)]]
    ):
        rows = [
            dict(salesorderid=order_id, revisionnumber=revision)
            for order_id, revision in revisions
        ]
        add_file(
            tmp_path,
            "sales_order_header",
            batch_index,
            make_arrow_table("sales_order_header", rows),
        )
        files_before = sorted(unaffected_partition.glob("*"))
        CurrentOrders(
            read_table_stream(spark, str(tmp_path), "sales_order_header"),
            str(tmp_path / "job"),
        ).run()
        assert (
            batch_index == 0
            or sorted(unaffected_partition.glob("*")) == files_before != []
        )
    result = spark.read.parquet(str(tmp_path / "job/result"))
    assert_rows_equal(
        result.select("salesorderid", "revisionnumber"),
        [(1, 3), (5 * ORDERS_PER_PARTITION, 1)],
    )


def test_upsert_applies_batch_exactly_once_after_failed_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    def sum_volume(df):
        return df.groupBy("id").sum("volume").toDF("id", "volume")

    def make_batch(*rows):
        return create_literal_df(spark, rows, "id int, volume bigint")

    def truncate_partition_and_fail(df, mode):
        df.limit(0).write.parquet(str(tmp_path / "sums/key_range=1"), mode="overwrite")
        raise OSError("made-up outage")

    table = RangePartitionedTable(
        HadoopFolder(spark, tmp_path / "sums"), make_batch().schema, F.col("id")
    )
    table.upsert(make_batch((1, 10), (None, 20)), sum_volume, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_write", truncate_partition_and_fail)
        table.upsert(make_batch((1, 5)), sum_volume, 1)
    for _ in range(2):
        assert table.upsert(make_batch((1, 5)), sum_volume, 1) == {1}
        assert_rows_equal(table.rows(), [(1, 15), (None, 20)])


def test_join_on_skewed_order_key_produces_at_most_two_rows_per_match(spark):
    micros_per_minute = 60 * 10**6
    header_exprs = (
        "1L AS salesorderid",
        "1 AS revisionnumber",
        "1 AS territoryid",
        "1 AS shipdate",
    )
    headers = spark.range(10_000).selectExpr(
        *header_exprs, f"(30000 + 3 * id) * {micros_per_minute} AS shipped_at"
    )
    lines = spark.range(20_000).selectExpr(
        "1L AS salesorderid", "id", f"id * {micros_per_minute} AS booked_at"
    )
    joined = join_lines_to_windows(lines, build_shipping_windows(headers))
    assert joined.distinct().count() == 20_000 and joined.count() <= 2 * 20_000


@pytest.mark.parametrize("first", ["sales_order_header", "sales_order_detail"])
def test_shipped_lines_match_when_join_window_spans_all_of_february(
    spark, tmp_path, first
):
    rows_by_table = {
        "sales_order_detail": [
            dict(salesorderid=1, modifieddate="2013-01-31 12:00:00")
        ],
        "sales_order_header": [
            dict(
                salesorderid=1,
                status=5,
                revisionnumber=1,
                modifieddate="2013-03-02 12:00:00",
            ),
            dict(
                salesorderid=1,
                status=5,
                revisionnumber=2,
                modifieddate="2013-03-02 12:00:01",
            ),
        ],
    }
    for is_first_batch in (True, False):
        for table, rows in rows_by_table.items():
            add_file(
                tmp_path,
                table,
                is_first_batch,
                make_arrow_table(
                    table, rows if (table == first) == is_first_batch else []
                ),
            )
        lines, headers = (
            read_table_stream(spark, str(tmp_path), table) for table in rows_by_table
        )
        matches = ShippedLines(headers, lines, str(tmp_path / "job")).run()
    assert_rows_equal(matches.select("salesorderid", "revisionnumber"), [(1, 1)])
