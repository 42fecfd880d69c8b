"""The market job: load the raw files, then build and write eight reports from the loaded data.

<raw>/hist/<symbol>.csv              ->  <processed>/prices
<raw>/meta/*.csv                     ->  <processed>/symbols
<raw>/definitions/definitions.json   ->  <processed>/definitions
                                         <processed>/reports/<report>
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.market import export, formats, funds, monthly, segments, series
from salesmart.plans.runs import JobRun, compute_file_listing_checksum
from salesmart.sinks.workspace import store


def load_prices(spark: SparkSession, raw: str, processed: str) -> DataFrame:
    """Overwrite the prices dataset from the raw price files and return it."""
    return store(
        formats.read_price_files(spark, f"{raw}/{formats.PRICE_FOLDER}"),
        f"{processed}/prices",
    )


def load_symbols(spark: SparkSession, raw: str, processed: str) -> DataFrame:
    """Overwrite the symbols dataset from the raw metadata files and return it."""
    return store(
        formats.read_symbol_metadata(spark, f"{raw}/{formats.METADATA_FOLDER}"),
        f"{processed}/symbols",
    )


def load_definitions(spark: SparkSession, raw: str, processed: str) -> DataFrame:
    """Overwrite the code definitions dataset from the raw JSON document and return it."""
    return store(
        formats.read_definitions(spark, f"{raw}/{formats.DEFINITIONS_FOLDER}"),
        f"{processed}/definitions",
    )


class MarketData:
    """Access to the datasets and reports in the job's processed folder."""

    def __init__(self, spark: SparkSession, processed: str):
        self._spark = spark
        self._processed = processed

    @cached_property
    def prices(self) -> DataFrame:
        """The loaded price bars."""
        return self._spark.read.parquet(f"{self._processed}/prices")

    @cached_property
    def symbols(self) -> DataFrame:
        """The loaded symbol metadata."""
        return self._spark.read.parquet(f"{self._processed}/symbols")

    @cached_property
    def definitions(self) -> DataFrame:
        """The loaded code definitions."""
        return self._spark.read.parquet(f"{self._processed}/definitions")

    def report(self, name: str) -> DataFrame:
        """Read one of the stored ``REPORTS``, sorted in display order."""
        report = REPORTS[name]
        df = self._spark.read.parquet(f"{self._processed}/reports/{name}")
        return df.orderBy(*map(F.desc, report.descending), *report.ascending)

    def symbol_overview(self) -> DataFrame:
        """Return dataset and monthly report row counts, last trade date and peak turnover per symbol with prices."""
        last_date = F.max("trade_date").alias("last_date")
        price_stats = self.prices.groupBy("symbol").agg(
            F.count("*").alias("price_rows"), last_date
        )
        metadata_counts = self.symbols.groupBy("symbol").agg(
            F.count("*").alias("metadata_rows")
        )
        grouped = self.report("monthly_volatility").groupBy("symbol")
        report_stats = grouped.agg(
            F.count("*").alias("report_rows"),
            F.max("turnover_average").alias("peak_turnover"),
        )
        overview = price_stats.join(metadata_counts, "symbol", "left").join(
            report_stats, "symbol", "left"
        )
        return overview.fillna(0, ["metadata_rows", "report_rows"])

    def refresh_report(self, name: str) -> None:
        """Rebuild one of the ``REPORTS`` from the loaded data and overwrite its output."""
        REPORTS[name].make(self).write.parquet(
            f"{self._processed}/reports/{name}", mode="overwrite"
        )


@dataclass(frozen=True)
class Report:
    """A report's build function and sort columns. It is sorted by ``descending`` first, then ``ascending``."""

    make: Callable[[MarketData], DataFrame]
    ascending: tuple[str, ...]
    descending: tuple[str, ...] = ()


def _build_distribution_report(code: str) -> Report:
    return Report(
        lambda data: segments.count_listings_by_code(
            data.symbols, data.definitions, code
        ),
        ("etf", code),
        ("symbol_count",),
    )


def _build_monthly_volatility_report(data: MarketData) -> DataFrame:
    listings = segments.with_definition(
        data.symbols, data.definitions, "listing_exchange", "exchange_definition"
    )
    return monthly.volatility_report(data.prices, listings)


LOAD_STEPS = {
    "load_prices": load_prices,
    "load_symbols": load_symbols,
    "load_definitions": load_definitions,
}
_LOAD_INPUT_FOLDERS = dict(
    zip(
        LOAD_STEPS,
        (formats.PRICE_FOLDER, formats.METADATA_FOLDER, formats.DEFINITIONS_FOLDER),
        strict=True,
    )
)

REPORTS = {
    **{code: _build_distribution_report(code) for code in segments.DEFINITION_GROUPS},
    "monthly_volatility": Report(
        _build_monthly_volatility_report, ("symbol", "last_day"), ("volume_average",)
    ),
    "streaks": Report(
        lambda data: series.compute_streak_scores(data.prices),
        ("streak_score", "symbol"),
    ),
    "price_moves": Report(
        lambda data: series.find_largest_price_moves(data.prices), ("symbol",)
    ),
    "fund_correlations": Report(
        lambda data: funds.best_correlations(data.prices, data.symbols), ("symbol",)
    ),
    "percentiles": Report(
        lambda data: monthly.percentile_report(data.prices), ("symbol", "last_day")
    ),
}


def run_market_job(
    spark: SparkSession, raw: str, processed: str, resume: bool = True
) -> MarketData:
    """Run the three loads and, once all have succeeded, the eight reports.

    After a failure, the next call reruns only the unfinished steps and those whose input files have changed.
    """
    data = MarketData(spark, processed)
    with JobRun(spark, processed, resume) as run:
        loads = {
            name: partial(load, spark, raw, processed)
            for name, load in LOAD_STEPS.items()
        }
        run.do(
            loads,
            lambda name: compute_file_listing_checksum(
                spark, f"{raw}/{_LOAD_INPUT_FOLDERS[name]}"
            ),
        )
        if run.finished(*LOAD_STEPS):
            run.do(
                {name: partial(data.refresh_report, name) for name in REPORTS},
                lambda _: run.results_of(*LOAD_STEPS),
            )
    return data


def export_and_report(
    symbol_directory: DataFrame, prices: DataFrame, raw: str, processed: str
) -> MarketData:
    """Export the symbols and prices to ``raw``, then run the job. ``raw`` must already contain the definitions."""
    export.write_delivery(prices, symbol_directory, raw)
    return run_market_job(prices.sparkSession, raw, processed)
