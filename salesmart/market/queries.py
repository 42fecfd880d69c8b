"""Market report and job entry points. Each takes a Spark session and a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.market import (
    coverage,
    export,
    funds,
    monthly,
    risk,
    segments,
    series,
    symbols,
)
from salesmart.market.formats import parse_landed_definitions, parse_landed_prices
from salesmart.market.history import PriceHistory
from salesmart.sinks.workspace import checkpoint, get_named_folder, new_scratch_folder
from salesmart.sources.tables import read_table


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_prices")


def _read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbol_directory")


def _compute_code_distribution(
    spark: SparkSession, data_dir: str, code_col: str
) -> DataFrame:
    definitions = parse_landed_definitions(read_table(spark, data_dir, "landing_lines"))
    return segments.count_listings_by_code(
        _read_directory(spark, data_dir), definitions, code_col
    )


def select_valid_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tradable listings that have prices to the metadata file and return them."""
    listings = checkpoint(
        symbols.filter_listings_with_prices(
            _read_directory(spark, data_dir), _read_prices(spark, data_dir)
        )
    )
    symbols.write_symbol_metadata(listings, get_named_folder(spark, "symbol-metadata"))
    return listings


def export_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one price file per tradable symbol and return a summary of the files."""
    folder = get_named_folder(spark, "price-export")
    export.write_price_files(
        _read_prices(spark, data_dir), _read_directory(spark, data_dir), folder
    )
    return export.describe_price_files(spark, folder)


def symbol_list_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the tradable listings into pages that can be fetched independently."""
    return symbols.paginate_listings(_read_directory(spark, data_dir))


def merge_price_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the price history and upsert the landed price files into it."""
    history = PriceHistory(spark, new_scratch_folder(spark, "price-history"))
    history.seed(_read_prices(spark, data_dir))
    return history.merge(
        parse_landed_prices(read_table(spark, data_dir, "landing_lines"))
    )


def price_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, overdue and restated price days for each tradable symbol."""
    return coverage.compute_feed_coverage(
        _read_prices(spark, data_dir), _read_directory(spark, data_dir)
    )


def symbols_by_financial_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stocks and funds by financial status."""
    return _compute_code_distribution(spark, data_dir, "financial_status")


def symbols_by_market_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stocks and funds by market category."""
    return _compute_code_distribution(spark, data_dir, "market_category")


def symbols_by_listing_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stocks and funds by listing exchange."""
    return _compute_code_distribution(spark, data_dir, "listing_exchange")


def monthly_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly averages and volatilities per listing, highest average volume first."""
    report = monthly.volatility_report(
        _read_prices(spark, data_dir), _read_directory(spark, data_dir)
    )
    other_cols = [column for column in report.columns if column != "listing_no"]
    return report.select("listing_no", *other_cols).orderBy(
        F.desc("volume_average"), "listing_no", "last_day"
    )


def top_traded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty symbol-months with the highest average volume."""
    return monthly.top_months_by_volume(
        _read_prices(spark, data_dir), _read_directory(spark, data_dir)
    )


def monthly_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 95th price percentile and its normal-model estimate for each symbol-month."""
    return monthly.percentile_report(_read_prices(spark, data_dir))


def percentile_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how accurately the normal model estimates the 95th price percentile in each month."""
    return monthly.estimate_accuracy(
        monthly.percentile_report(_read_prices(spark, data_dir))
    )


def approx_market_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate market-wide median and 95th percentile price per month."""
    return monthly.market_percentiles(_read_prices(spark, data_dir))


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day price change and running volume per symbol."""
    return series.compute_price_changes(_read_prices(spark, data_dir))


def trading_streak_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score symbols by the number of traded days that directly follow another, lowest score first."""
    return series.compute_streak_scores(_read_prices(spark, data_dir)).orderBy(
        "streak_score", "symbol"
    )


def longest_idle_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's longest streak of zero-volume days."""
    return series.find_zero_volume_streaks(_read_prices(spark, data_dir))


def largest_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's largest daily decrease and increase; a late listing's first price is compared with 0."""
    return series.find_largest_price_moves(_read_prices(spark, data_dir))


def largest_moves_after_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's largest daily decrease and increase between two observed prices."""
    return series.find_largest_price_moves(
        _read_prices(spark, data_dir), opening_price=None
    )


def etf_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fund's price on every date, imputing missing prices with the fund's mean."""
    return funds.price_matrix(
        _read_prices(spark, data_dir), _read_directory(spark, data_dir)
    )


def etf_best_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most highly correlated other fund for each fund."""
    return funds.best_correlations(
        _read_prices(spark, data_dir), _read_directory(spark, data_dir)
    )


def approx_etf_best_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's approximate best match by correlation, in linear time."""
    return funds.approx_best_correlations(
        _read_prices(spark, data_dir), _read_directory(spark, data_dir)
    )


def etf_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund pairs with near-perfect positive or negative correlation."""
    return funds.correlated_pairs(
        _read_prices(spark, data_dir), _read_directory(spark, data_dir)
    )


def etf_correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funds into connected components of highly correlated price histories."""
    return funds.correlation_groups(
        _read_prices(spark, data_dir), _read_directory(spark, data_dir)
    )


def symbol_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's beta, alpha and R-squared against the market."""
    return risk.compute_market_betas(_read_prices(spark, data_dir))


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by volatility and liquidity."""
    return risk.assign_risk_clusters(_read_prices(spark, data_dir))
