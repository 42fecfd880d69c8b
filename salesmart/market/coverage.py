"""Per-symbol feed coverage metrics, used to decide which symbols to refetch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.statistics import has_multiple_values
from salesmart.market.symbols import get_feed_symbols


def compute_feed_coverage(prices: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute coverage per tradable feed symbol, relative to the dates on which any symbol has a price.

    ``missing_days`` counts the dates missing between the symbol's first and last price, ``days_behind``
    the dates after its last price, and ``restated_days`` the dates on which it has conflicting prices.
    The first two are null for a symbol with no prices.
    """
    bars = prices.dropna(subset=["trade_date", "adj_close"])
    # The calendar has one row per date regardless of symbol count, so an unpartitioned window is safe.
    age = F.row_number().over(Window.orderBy(F.desc("trade_date"))) - 1
    calendar = (
        bars.select("trade_date").distinct().withColumn("age", age.cast("bigint"))
    )
    coverage = (
        bars.groupBy("symbol", "trade_date")
        .agg(has_multiple_values("adj_close").alias("restated"))
        .join(F.broadcast(calendar), "trade_date")
        .groupBy("symbol")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("priced_days"),
            F.expr("max(age) - min(age) + 1 - count(*) AS missing_days"),
            F.min("age").alias("days_behind"),
            F.count_if("restated").alias("restated_days"),
        )
    )
    return (
        get_feed_symbols(directory)
        .join(coverage, "symbol", "left")
        .fillna(0, ["priced_days", "restated_days"])
    )
