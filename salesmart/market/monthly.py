"""Monthly price statistics. Bars are not deduplicated, and those with a null date are grouped under a null month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.statistics import sample_std
from salesmart.operators.quantiles import exact_quantile

MEASURES = ("volume", "close_price", "turnover")


def monthly_bars(prices: DataFrame, fill: float | None = 0) -> DataFrame:
    """Select each bar's measures and month-end ``last_day``. Null values are replaced with ``fill`` unless it is None."""
    filled = prices if fill is None else prices.fillna(fill, ["volume", "adj_close"])
    return filled.selectExpr(
        "symbol",
        "last_day(trade_date) AS last_day",
        "volume",
        "adj_close AS close_price",
        "volume * adj_close AS turnover",
    )


def mean_aggregates() -> list[Column]:
    """Return a mean aggregate expression for each measure in ``monthly_bars``."""
    return [F.avg(measure).alias(f"{measure}_average") for measure in MEASURES]


def monthly_statistics(prices: DataFrame, fill: float | None = 0) -> DataFrame:
    """Compute the mean and sample standard deviation of volume, price and turnover per symbol and month."""
    volatilities = [
        sample_std(measure).alias(f"{measure}_volatility") for measure in MEASURES
    ]
    return (
        monthly_bars(prices, fill)
        .groupBy("symbol", "last_day")
        .agg(*mean_aggregates(), *volatilities)
    )


def volatility_report(prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Join ``monthly_statistics`` to every listing of each symbol, dropping unlisted symbols."""
    return monthly_statistics(prices).join(symbols, "symbol")


def top_months_by_volume(
    prices: DataFrame, symbols: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` symbol-months by average volume among listed symbols, with the rank in ``place``."""
    sort_order = [
        F.desc("volume_average"),
        F.asc("symbol"),
        F.asc_nulls_last("last_day"),
    ]
    # Avoid a semi join: Spark would push it below the aggregation, shuffling all bars of a skewed symbol to one task.
    listed_stats = monthly_statistics(prices).join(
        symbols.select("symbol").distinct(), "symbol"
    )
    top_months = (
        listed_stats.select("symbol", "last_day", "volume_average")
        .orderBy(sort_order)
        .limit(top_n)
    )
    return top_months.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("place"), "*"
    )


def percentile_report(
    prices: DataFrame, fill: float | None = 0, z_score: float = 2.0
) -> DataFrame:
    """Compute each symbol-month's exact 95th percentile price and the normal estimate ``mean + z_score * std``."""
    moments = [
        F.avg("close_price").alias("price_mean"),
        sample_std("close_price").alias("price_std"),
    ]
    return (
        exact_quantile(
            monthly_bars(prices, fill),
            ["symbol", "last_day"],
            "close_price",
            0.95,
            moments,
        )
        .withColumnRenamed("quantile", "actual_percentile_95")
        .withColumn(
            "normal_percentile_95", F.col("price_mean") + z_score * F.col("price_std")
        )
    )


def estimate_accuracy(percentiles: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Summarize the relative error of the normal estimates in a ``percentile_report`` by month.

    ``too_high`` and ``too_low`` count the symbols whose error in that direction exceeds ``tolerance``,
    given as a fraction. Symbols without an estimate or a positive actual percentile are excluded.
    """
    relative_error = F.try_divide("normal_percentile_95", "actual_percentile_95") - 1
    return (
        percentiles.filter(
            "actual_percentile_95 > 0 AND normal_percentile_95 IS NOT NULL"
        )
        .groupBy("last_day")
        .agg(
            F.count("*").alias("symbol_count"),
            F.avg(F.abs(relative_error)).alias("mean_relative_error"),
            F.count_if(relative_error > tolerance).alias("too_high"),
            F.count_if(relative_error < -tolerance).alias("too_low"),
        )
    )


def market_percentiles(prices: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate the market-wide median and 95th percentile price per month using mergeable sketches."""
    approx_quantiles = F.percentile_approx(
        "close_price", [0.5, 0.95], round(1 / rank_error)
    )
    return (
        monthly_bars(prices.filter("trade_date IS NOT NULL"))
        .groupBy("last_day")
        .agg(F.count("*").alias("price_rows"), approx_quantiles.alias("quantiles"))
        .selectExpr(
            "last_day",
            "price_rows",
            "quantiles[0] AS median_price",
            "quantiles[1] AS percentile_95",
        )
    )
