"""Price correlation analysis for exchange-traded funds.

The fund calendar contains every date on which any fund has a bar. A fund's missing prices on
those dates are imputed with its mean price.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.market.series import aggregate_daily_prices
from salesmart.operators.correlation import SeriesSet
from salesmart.operators.joins import lookup_join
from salesmart.sinks.workspace import checkpoint

CORRELATION_THRESHOLD = 0.98


def fund_symbols(symbols: DataFrame) -> DataFrame:
    """Return the distinct symbols listed as ETFs."""
    return (
        symbols.filter("etf = 'Y' AND symbol IS NOT NULL").select("symbol").distinct()
    )


def _fund_bars(prices: DataFrame, symbols: DataFrame) -> DataFrame:
    return lookup_join(prices, fund_symbols(symbols), ["symbol"], "left_semi")


def _fund_series(prices: DataFrame, symbols: DataFrame) -> SeriesSet:
    daily_prices = aggregate_daily_prices(_fund_bars(prices, symbols))
    return SeriesSet(
        daily_prices.selectExpr(
            "symbol AS key", "trade_date AS day", "adj_close AS value"
        )
    )


def price_matrix(prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per calendar date and fund; ``was_filled`` flags prices imputed with the fund's mean."""
    bars = _fund_bars(prices, symbols)
    # Each fund's collected list has one entry per date, so its size is bounded by the calendar.
    histories = (
        aggregate_daily_prices(bars)
        .filter("adj_close IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.expr(
                "collect_list(struct(trade_date, adj_close, false AS was_filled)) AS own"
            ),
            F.avg("adj_close").alias("mean"),
        )
    )
    imputed_prices_sql = """transform(array_except(calendar, own.trade_date),
                        day -> struct(day AS trade_date, mean AS adj_close, true AS was_filled))"""
    return (
        fund_symbols(symbols)
        .join(histories, "symbol", "left")
        .withColumn("own", F.expr("coalesce(own, array())"))
        .withColumn(
            "calendar",
            bars.select("trade_date")
            .distinct()
            .select(F.collect_list("trade_date"))
            .scalar(),
        )
        .selectExpr("symbol", f"inline(concat(own, {imputed_prices_sql}))")
        .select("trade_date", "symbol", "adj_close", "was_filled")
    )


def price_crosstab(
    prices: DataFrame, symbols: DataFrame, selected_symbols: Sequence[str]
) -> DataFrame:
    """Pivot ``price_matrix`` to one column per fund for a small selection of funds, sorted by date."""
    selected_prices = price_matrix(prices, symbols).filter(
        F.col("symbol").isin(*selected_symbols)
    )
    # Pivot on each fund's list position so that symbols containing a dot are not parsed as nested columns.
    indexed_prices = selected_prices.withColumn(
        "place", F.array_position(F.lit(list(selected_symbols)), F.col("symbol"))
    )
    pivoted = (
        indexed_prices.groupBy("trade_date")
        .pivot("place", list(range(1, len(selected_symbols) + 1)))
        .agg(F.max("adj_close"))
    )
    return pivoted.orderBy("trade_date").toDF("trade_date", *selected_symbols)


def best_correlations(prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """For each fund, find the other fund whose prices are most correlated with its own."""
    return (
        _fund_series(prices, symbols).best_partners().withColumnRenamed("key", "symbol")
    )


def approx_best_correlations(prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """Approximate ``best_correlations`` in linear time. Matches are almost always optimal or near-optimal."""
    return (
        _fund_series(prices, symbols)
        .near_best_partners()
        .withColumnRenamed("key", "symbol")
    )


def correlated_pairs(
    prices: DataFrame, symbols: DataFrame, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Return the pairs of funds with a strong positive or negative price correlation."""
    return (
        _fund_series(prices, symbols)
        .strong_pairs(threshold)
        .toDF("symbol_a", "symbol_b", "correlation")
    )


def correlation_groups(
    prices: DataFrame, symbols: DataFrame, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Assign each fund to a connected component of highly correlated funds, identified by its smallest symbol."""
    members = checkpoint(
        _fund_series(prices, symbols).groups(threshold).toDF("symbol", "group_symbol")
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_symbol"])
