"""Structured Streaming jobs that read from a directory of source tables.

Reuse the same ``folder`` to process only new data incrementally; if it is omitted, the job starts from
scratch. If ``every`` sets a trigger interval, such as ``"1 minute"``, the job runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.tables import read_table_stream
from salesmart.streaming import orders, prices
from salesmart.warehouse.model import Warehouse


def stream_price_file_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest dated price lines with exactly-once semantics."""
    return prices.PriceIngest(
        read_table_stream(spark, data_dir, "landing_lines"), folder
    ).run(every)


def stream_monthly_price_stats(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate monthly price and volume statistics per symbol."""
    return prices.MonthlyStatistics(
        read_table_stream(spark, data_dir, "daily_prices"), folder
    ).run(every)


def stream_latest_price_change(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest price and day-over-day change per symbol."""
    return prices.LatestChanges(
        read_table_stream(spark, data_dir, "daily_prices"), folder
    ).run(every)


def stream_order_header_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert order headers, keeping the current revision of each order."""
    return orders.CurrentOrders(
        read_table_stream(spark, data_dir, "sales_order_header"), folder
    ).run(every)


def stream_category_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate daily revenue per product subcategory."""
    order_lines = read_table_stream(spark, data_dir, "sales_order_detail")
    return orders.DailyCategoryRevenue(
        order_lines, Warehouse.in_folder(spark, data_dir), folder
    ).run(every)


def stream_shipped_order_lines(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the stream of order lines to their shipped order headers."""
    headers = read_table_stream(spark, data_dir, "sales_order_header")
    return orders.ShippedLines(
        headers, read_table_stream(spark, data_dir, "sales_order_detail"), folder
    ).run(every)
