"""Streaming jobs for sales order headers and lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.dates import wall_clock_micros
from salesmart.functions.fingerprints import fingerprint
from salesmart.functions.money import AMOUNT_TYPE, line_amount, total
from salesmart.operators.joins import lookup_join, salted_join
from salesmart.sales.orders import get_latest_headers
from salesmart.sales.revenue import line_total_aggregates, with_category
from salesmart.session import run_concurrently
from salesmart.streaming.job import UpsertJob, StreamJob
from salesmart.streaming.tables import RangePartitionedTable
from salesmart.warehouse.model import Warehouse

SHIPPED_STATUS = 5
SHIPPING_WINDOW_DAYS = 30
# Order IDs increase over time, so a micro-batch affects only a few partitions regardless of table size.
ORDERS_PER_PARTITION = 2**21

_PERIOD_MICROSECONDS = SHIPPING_WINDOW_DAYS * 86_400 * 10**6
_SHIPMENT_COLUMNS = ("salesorderid", "revisionnumber", "territoryid", "shipdate")


class CurrentOrders(UpsertJob):
    """Maintains the latest revision of each order. A late-arriving older revision never overwrites a newer one."""

    COLUMNS = ("status", "totaldue", "shipdate", "territoryid", "customerid")

    def __init__(self, headers_df: DataFrame, folder: str | None = None):
        revisions_df = headers_df.select(
            "salesorderid", "revisionnumber", "modifieddate", *self.COLUMNS
        )
        super().__init__(revisions_df, _order_partition_expr(), folder)

    def _prepare(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._merge(batch_df)

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_headers(df, *self.COLUMNS)


class DailyCategoryRevenue(UpsertJob):
    """Aggregates line count, units and revenue per subcategory and day, deduplicating redelivered lines."""

    def __init__(
        self, lines_df: DataFrame, warehouse: Warehouse, folder: str | None = None
    ):
        self._warehouse = warehouse
        facts_df = lines_df.select(
            "productid",
            "orderqty",
            "unitprice",
            "modifieddate",
            *fingerprint(lines_df.columns),
        )
        super().__init__(
            facts_df.dropDuplicates(facts_df.columns[-2:]), F.year("sales_date"), folder
        )

    def _prepare(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        product_totals_df = batch_df.groupBy(
            "productid", F.to_date("modifieddate").alias("sales_date")
        ).agg(F.count("*").alias("line_count"), *line_total_aggregates())
        return self._merge(with_category(product_totals_df, self._warehouse))

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("category", "sales_date").agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units_ordered").alias("units_ordered"),
            total("total_revenue").alias("total_revenue"),
        )


class ShippedLines(StreamJob):
    """Joins each line to the headers that marked its order shipped within the next 30 days, without duplicates.

    Either side of the join may arrive first, so both are persisted: lines are deduplicated, and
    headers are stored as the time windows in which a matching line must have been booked. Each
    micro-batch appends the new matches from the order partitions it affects.
    """

    def __init__(
        self, headers_df: DataFrame, lines_df: DataFrame, folder: str | None = None
    ):
        booked_df = lines_df.select(
            "salesorderid",
            "salesorderdetailid",
            "productid",
            line_amount().cast(AMOUNT_TYPE).alias("line_revenue"),
            wall_clock_micros("modifieddate").alias("booked_at"),
        )
        shipped_df = headers_df.filter(F.col("status") == SHIPPED_STATUS)
        shipped_df = shipped_df.select(
            *_SHIPMENT_COLUMNS, wall_clock_micros("modifieddate").alias("shipped_at")
        )
        super().__init__(
            booked_df.unionByName(shipped_df, allowMissingColumns=True), folder
        )
        self._line_columns = booked_df.columns
        windows = build_shipping_windows(shipped_df)
        self._lines = RangePartitionedTable(
            self._folder / "lines", booked_df.schema, _order_partition_expr()
        )
        self._windows = RangePartitionedTable(
            self._folder / "windows", windows.schema, _order_partition_expr()
        )
        matches_df = booked_df.join(shipped_df, "salesorderid").drop(
            "booked_at", "shipped_at"
        )
        self._matches = RangePartitionedTable(
            self._folder / "result", matches_df.schema, _order_partition_expr()
        )

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(self._store_batch)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.dropna(subset="booked_at").select(self._line_columns)
        windows = build_shipping_windows(batch_df.dropna(subset="shipped_at"))
        line_partitions, window_partitions = run_concurrently(
            batch_df.sparkSession,
            lambda: self._lines.upsert(lines_df, DataFrame.distinct, batch_id),
            lambda: self._windows.upsert(windows, _merge_windows, batch_id),
        )
        partitions = line_partitions | window_partitions
        matches_df = join_lines_to_windows(
            self._lines.rows(partitions), self._windows.rows(partitions)
        ).distinct()
        self._matches.append(
            lookup_join(
                matches_df,
                self._matches.rows(partitions),
                matches_df.columns,
                "left_anti",
            )
        )

    def result(self) -> DataFrame:
        return self._matches.rows()


def build_shipping_windows(shipments_df: DataFrame) -> DataFrame:
    """Build the 30-day lookback window for each ``shipped_at``, split in two at a fixed 30-day period boundary.

    All windows that begin a period overlap, as do all that end one. Any number of headers that
    would produce the same match therefore merge into at most two windows per period.
    """
    period = f"(shipped_at - pmod(shipped_at, {_PERIOD_MICROSECONDS}))"
    stack_sql = f"""stack(2, {period}, true, {period}, shipped_at,
                         {period} - {_PERIOD_MICROSECONDS}, false, shipped_at - {_PERIOD_MICROSECONDS}, {period})"""
    return _merge_windows(
        shipments_df.selectExpr(
            *_SHIPMENT_COLUMNS, f"{stack_sql} AS (period, begins_period, opens, closes)"
        )
    )


def join_lines_to_windows(lines_df: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each line to its order's shipping windows that contain its ``booked_at`` time."""
    binned_df = lines_df.withColumn(
        "period", F.expr(f"booked_at - pmod(booked_at, {_PERIOD_MICROSECONDS})")
    )
    return (
        salted_join(binned_df, windows, "salesorderid", "inner", also=["period"])
        .filter("booked_at BETWEEN opens AND closes")
        .drop("booked_at", "period", "begins_period", "opens", "closes")
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    grouped_windows = windows.groupBy(*_SHIPMENT_COLUMNS, "period", "begins_period")
    return grouped_windows.agg(
        F.min("opens").alias("opens"), F.max("closes").alias("closes")
    )


def _order_partition_expr() -> Column:
    return F.expr(f"salesorderid div {ORDERS_PER_PARTITION}")
