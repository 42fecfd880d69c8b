"""Export price history as one CSV file per symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.market.formats import (
    METADATA_FOLDER,
    PRICE_CELLS,
    PRICE_FOLDER,
    PRICE_HEADER,
    read_price_files,
)
from salesmart.market.symbols import (
    get_feed_symbols,
    filter_listings_with_prices,
    write_symbol_metadata,
)
from salesmart.operators.joins import lookup_join
from salesmart.session import run_concurrently
from salesmart.sinks.files import write_named_files


def write_delivery(prices: DataFrame, directory: DataFrame, raw_dir: str) -> None:
    """Overwrite the metadata and price files in ``raw_dir``, the market job's input folder."""
    run_concurrently(
        prices.sparkSession,
        lambda: write_symbol_metadata(
            filter_listings_with_prices(directory, prices),
            f"{raw_dir}/{METADATA_FOLDER}",
        ),
        lambda: write_price_files(prices, directory, f"{raw_dir}/{PRICE_FOLDER}"),
    )


def write_price_files(prices: DataFrame, directory: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one date-sorted ``<symbol>.csv`` per tradable symbol that has prices."""
    tradable_prices = lookup_join(
        prices, get_feed_symbols(directory), ["symbol"], "left_semi"
    )
    bars = tradable_prices.withColumn("file_name", F.concat("symbol", F.lit(".csv")))
    line = F.array_join(
        F.array(*(F.col(column).cast("string") for column in PRICE_CELLS)), ",", ""
    )
    write_named_files(
        bars,
        [F.asc_nulls_last(column) for column in PRICE_CELLS],
        folder,
        line,
        PRICE_HEADER,
    )


def describe_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read price files and return each file's row count, date range and control totals."""
    return (
        read_price_files(spark, folder)
        .groupBy("symbol")
        .agg(
            F.concat("symbol", F.lit(".csv")).alias("file_name"),
            F.count("*").alias("price_rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum("volume").alias("total_volume"),
            F.sum("adj_close").alias("adj_close_sum"),
        )
    )
