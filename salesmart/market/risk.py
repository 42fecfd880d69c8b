"""Risk measures computed from each symbol's daily returns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.statistics import sample_std, has_multiple_values
from salesmart.market.series import compute_daily_returns
from salesmart.sinks.workspace import checkpoint, stash

MIN_RETURNS = 20
RISK_FEATURES = ("volatility", "liquidity")


def compute_market_betas(
    prices: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the market return, the mean across symbols."""
    returns = stash(
        compute_daily_returns(prices).select("symbol", "trade_date", "day_return")
    )
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("day_return").alias("market_return")
    )
    # Safe to broadcast: there is at most one row per calendar day, regardless of the number of symbols.
    regressions = (
        returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_days"),
            F.regr_slope("day_return", "market_return").alias("beta"),
            F.regr_intercept("day_return", "market_return").alias("alpha"),
            F.try_divide(F.var_pop("market_return"), F.var_pop("day_return")).alias(
                "variance_ratio"
            ),
            has_multiple_values("day_return").alias("symbol_moves"),
            has_multiple_values("market_return").alias("market_moves"),
        )
    )
    return regressions.filter(
        f"return_days >= {min_returns} AND market_moves"
    ).selectExpr(
        "symbol",
        "return_days",
        "beta",
        "alpha",
        "if(symbol_moves, beta * beta * variance_ratio, NULL) AS r_squared",
    )


def compute_risk_features(
    prices: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each symbol's ``volatility`` of returns and its ``liquidity``, defined as log10(1 + mean volume)."""
    volatility = (
        compute_daily_returns(prices)
        .groupBy("symbol")
        .agg(
            sample_std("day_return").alias("volatility"),
            F.count("*").alias("return_days"),
        )
        .filter(f"return_days >= {min_returns}")
    )
    dated_prices = prices.filter("trade_date IS NOT NULL")
    liquidity = dated_prices.groupBy("symbol").agg(
        F.expr("log10(1 + avg(greatest(volume, 0))) AS liquidity")
    )
    return volatility.join(liquidity, "symbol").select("symbol", *RISK_FEATURES)


def assign_risk_clusters(
    prices: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return the risk features with a ``cluster_id`` from k-means on their standardised values."""
    features = checkpoint(compute_risk_features(prices))
    stats = features.agg(
        *(F.array(F.avg(name), sample_std(name)) for name in RISK_FEATURES)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(RISK_FEATURES, stats)
        if stddev
    ]
    if not standardised:
        return features.withColumn("cluster_id", F.lit(0))
    training_df = features.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
    ).fit(training_df)
    return model.transform(training_df).drop("features")
