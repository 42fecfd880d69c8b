"""Filter, paginate, export and refresh the exchange's symbol directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.market.formats import (
    SYMBOL_COLUMNS,
    SYMBOL_HEADER,
    read_symbol_directory,
)
from salesmart.operators.joins import lookup_join
from salesmart.operators.latest import deduplicate_by_max
from salesmart.operators.running import with_row_index
from salesmart.sinks.catalog import Database

DEFAULT_PAGE_SIZE = 3000


def filter_tradable_listings(directory: DataFrame) -> DataFrame:
    """Filter out test issues. Trailer records have no ``test_issue`` flag and are also dropped."""
    return directory.filter("test_issue = 'N'")


def get_feed_symbols(directory: DataFrame) -> DataFrame:
    """Return the distinct, non-null feed symbols of the tradable listings as ``symbol``."""
    return (
        filter_tradable_listings(directory)
        .selectExpr("feed_symbol AS symbol")
        .dropna()
        .distinct()
    )


def _with_list_position(directory: DataFrame) -> DataFrame:
    return with_row_index(
        filter_tradable_listings(directory), "list_position", ["listing_no"]
    )


def get_listings_page(
    directory: DataFrame, offset: int, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return up to ``limit`` tradable listings, skipping the first ``offset`` in ``listing_no`` order."""
    is_in_page = F.col("list_position").between(offset, offset + limit - 1)
    return _with_list_position(directory).filter(is_in_page).drop("list_position")


def paginate_listings(
    directory: DataFrame, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return each tradable listing's position and the offset and size of its page (see ``get_listings_page``)."""
    indexed = _with_list_position(
        directory.select("listing_no", "feed_symbol", "test_issue")
    ).drop("test_issue")
    paginated = indexed.withColumn(
        "slice_offset", F.expr(f"list_position div {limit} * {limit}")
    )
    return paginated.withColumn(
        "slice_size", F.count("*").over(Window.partitionBy("slice_offset"))
    )


def filter_listings_with_prices(directory: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the tradable listings whose feed symbol has any price history."""
    priced_symbols = prices.select(F.col("symbol").alias("feed_symbol")).distinct()
    return lookup_join(
        filter_tradable_listings(directory).dropna(subset="feed_symbol"),
        priced_symbols,
        ["feed_symbol"],
        "left_semi",
    )


def write_symbol_metadata(listings: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with the metadata CSV. Reading part files in name order preserves ``listing_no`` order."""
    listings.orderBy("listing_no").select(*SYMBOL_COLUMNS).toDF(
        *SYMBOL_HEADER
    ).write.csv(
        folder,
        "overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tradable listings from a delivered symbol directory and assign each a ``listing_no``."""
    indexed = with_row_index(
        filter_tradable_listings(read_symbol_directory(spark, folder)),
        "position",
        ["list_order"],
    )
    return indexed.selectExpr("position + 1 AS listing_no", *SYMBOL_COLUMNS)


def refresh_symbol_directory(
    old_directory: DataFrame, delivery_folder: str, database: Database
) -> DataFrame:
    """Replace the ``symbol_directory`` table with a new delivery and return the listing changes."""
    listings = read_listings(database.spark, delivery_folder).filter(
        "symbol IS NOT NULL"
    )
    return detect_listing_changes(
        old_directory,
        database.replace(
            "symbol_directory", listings, "The current list of tradable symbols."
        ),
    )


def detect_listing_changes(
    old_directory: DataFrame, new_directory: DataFrame
) -> DataFrame:
    """Return symbols that were added, removed, or changed exchange or status, using each symbol's last listing."""

    def get_latest_listings(directory: DataFrame, prefix: str) -> DataFrame:
        listings = filter_tradable_listings(directory).filter("symbol IS NOT NULL")
        prefixed = listings.selectExpr(
            "symbol",
            f"listing_no AS {prefix}_no",
            f"listing_exchange AS {prefix}_exchange",
            f"financial_status AS {prefix}_status",
        )
        return deduplicate_by_max(prefixed, ["symbol"], [f"{prefix}_no"])

    change_kind = """
        CASE WHEN old_no IS NULL THEN 'added'
             WHEN new_no IS NULL THEN 'removed'
             WHEN NOT (old_exchange <=> new_exchange AND old_status <=> new_status) THEN 'changed'
        END AS change_kind"""
    return (
        get_latest_listings(old_directory, "old")
        .join(get_latest_listings(new_directory, "new"), "symbol", "full")
        .selectExpr(
            "symbol",
            change_kind,
            "old_exchange",
            "new_exchange",
            "old_status",
            "new_status",
        )
        .filter("change_kind IS NOT NULL")
    )
