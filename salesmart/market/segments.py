"""Distribution of listed stocks and funds across the exchange's classification codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNSPECIFIED = "Unspecified"

# Maps each code column of the symbol directory to its group in the definitions document.
DEFINITION_GROUPS = {
    "financial_status": "Financial_Status",
    "market_category": "Market_Category",
    "listing_exchange": "Listing_Exchange",
}


def with_definition(
    df: DataFrame, definitions: DataFrame, code_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the definition of ``code_col``, or "Unspecified" if the code is null or undefined."""
    lookup = definitions.filter(
        F.col("definition") == DEFINITION_GROUPS[code_col]
    ).select("code", "meaning")
    return (
        df.join(lookup.toDF(code_col, output_col), code_col, "left")
        .fillna({output_col: UNSPECIFIED})
        .select(*df.columns, output_col)
    )


def count_listings_by_code(
    symbols: DataFrame, definitions: DataFrame, code_col: str
) -> DataFrame:
    """Count the listings by ETF flag and ``code_col``, largest group first."""
    counts = (
        symbols.fillna({code_col: UNSPECIFIED})
        .groupBy("etf", code_col)
        .agg(F.count("*").alias("symbol_count"))
    )
    return with_definition(counts, definitions, code_col, "definition").orderBy(
        F.desc("symbol_count"), "etf", code_col
    )
