"""Day-over-day time series reports per symbol.

Every report starts from ``aggregate_daily_prices``, which reduces each symbol to one row per date before
any window is applied. Window partitions are thus bounded by the number of dates, even if the feed has duplicates.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def aggregate_daily_prices(prices: DataFrame) -> DataFrame:
    """Return one row per symbol and date, with the maximum ``adj_close`` and ``volume``."""
    return (
        prices.filter("trade_date IS NOT NULL")
        .groupBy("symbol", "trade_date")
        .agg(F.max("adj_close").alias("adj_close"), F.max("volume").alias("volume"))
    )


def compute_price_changes(prices: DataFrame) -> DataFrame:
    """Compute the day-over-day price change and running volume per symbol."""
    return aggregate_daily_prices(prices).select(
        "symbol",
        "trade_date",
        "adj_close",
        F.lag("trade_date").over(_symbol_date_window()).alias("previous_date"),
        (F.col("adj_close") - F.lag("adj_close").over(_symbol_date_window())).alias(
            "price_change"
        ),
        F.sum(F.zeroifnull("volume"))
        .over(_symbol_date_window())
        .alias("running_volume"),
    )


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute the simple return ``day_return`` for days where the current and previous prices are both positive."""
    return (
        aggregate_daily_prices(prices)
        .withColumn("previous", F.lag("adj_close").over(_symbol_date_window()))
        .filter("adj_close > 0 AND previous > 0")
        .selectExpr("symbol", "trade_date", "adj_close / previous - 1 AS day_return")
    )


def compute_streak_scores(prices: DataFrame) -> DataFrame:
    """Score each symbol as 1 plus the number of days where the current and previous volumes are both non-zero.

    The score never resets, so it peaks on the last such day, ``streak_date``.
    """
    return (
        aggregate_daily_prices(prices)
        .withColumn("previous", F.lag("volume").over(_symbol_date_window()))
        .filter("volume != 0 AND previous != 0")
        .groupBy("symbol")
        .agg(
            (F.count("*") + 1).alias("streak_score"),
            F.max("trade_date").alias("streak_date"),
        )
    )


def find_zero_volume_streaks(prices: DataFrame) -> DataFrame:
    """Return each symbol's longest zero-volume streak (the earliest on ties) and its number of such streaks."""
    # Gaps and islands: the running count of days with non-zero or null volume is constant within a streak.
    streak_id = F.count_if(F.expr("volume IS DISTINCT FROM 0")).over(
        _symbol_date_window()
    )
    streaks = (
        aggregate_daily_prices(prices)
        .withColumn("run", streak_id)
        .filter("volume = 0")
        .groupBy("symbol", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
        )
    )
    return (
        streaks.groupBy("symbol")
        .agg(
            F.expr("min(struct(-days AS rank, start_date, end_date, days)) AS longest"),
            F.count("*").alias("runs"),
        )
        .selectExpr(
            "symbol",
            "longest.days AS streak_days",
            "longest.start_date",
            "longest.end_date",
            "runs AS streak_count",
        )
    )


def find_largest_price_moves(
    prices: DataFrame, opening_price: float | None = 0.0
) -> DataFrame:
    """Return each symbol's minimum and maximum day-over-day price change, with the earliest date of each.

    ``opening_price`` is used as the previous price on a symbol's first day, so by default a late
    listing's entire first price counts as an increase; pass None to ignore first days. The
    earliest date in the table is always excluded.
    """
    first_date = prices.select(F.min("trade_date")).scalar()
    change = F.col("adj_close") - F.lag("adj_close", 1, opening_price).over(
        _symbol_date_window()
    )
    return (
        aggregate_daily_prices(prices)
        .withColumn("move", change)
        .filter(F.col("trade_date") > first_date)
        .groupBy("symbol")
        .agg(
            F.expr(
                "min(struct(move, trade_date)) FILTER (WHERE move IS NOT NULL) AS fall"
            ),
            F.expr(
                "min(struct(-move AS rank, trade_date, move)) FILTER (WHERE move IS NOT NULL) AS rise"
            ),
        )
        .selectExpr(
            "symbol",
            "fall.move AS largest_decrease",
            "fall.trade_date AS largest_decrease_date",
            "rise.move AS largest_increase",
            "rise.trade_date AS largest_increase_date",
        )
    )
