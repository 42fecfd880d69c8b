"""Deduplicate order headers, recompute their totals and convert them to the base currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fingerprints import fingerprint
from salesmart.functions.money import (
    AMOUNT_TYPE,
    account_number,
    amount_due,
    discounted_total,
    divide_half_up,
    order_number,
)
from salesmart.operators.joins import salted_join
from salesmart.operators.latest import deduplicate_by_max


def get_latest_headers(headers: DataFrame, *columns: str) -> DataFrame:
    """Return each order's latest revision with ``columns``, which also break ties in the order given."""
    order_by = ["revisionnumber", "modifieddate", *columns]
    return deduplicate_by_max(
        headers.select("salesorderid", *order_by), ["salesorderid"], order_by
    )


def with_recomputed_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute each header's ``subtotal`` and ``totaldue`` from its discounted order lines.

    Identical lines are deduplicated, and an order without lines keeps its subtotal. Also adds
    ``old_subtotal``, ``line_count`` and the derived order and account numbers.
    """
    order_totals = (
        lines.select(
            "salesorderid",
            "orderqty",
            "unitprice",
            "unitpricediscount",
            *fingerprint(lines.columns),
        )
        .distinct()
        .groupBy("salesorderid")
        .agg(F.count("*").alias("line_count"), discounted_total().alias("lines_total"))
    )
    return (
        salted_join(headers, order_totals, "salesorderid")
        .withColumns(
            {
                "old_subtotal": F.col("subtotal"),
                "subtotal": F.coalesce("lines_total", "subtotal").cast(AMOUNT_TYPE),
                "line_count": F.zeroifnull("line_count"),
                "salesordernumber": order_number("salesorderid"),
                "customer_account": account_number("customerid"),
            }
        )
        .withColumn("totaldue", amount_due())
        .drop("lines_total")
    )


def convert_totals_to_base_currency(
    headers: DataFrame, rates: DataFrame, base_currency: str
) -> DataFrame:
    """Convert each order's latest totals to the base currency using the exchange rate it references.

    ``rate_status`` is ``base`` if ``currencyrateid`` is null, ``converted`` if it matches a positive rate
    from the base currency, and otherwise ``no_rate``, with null converted amounts. There is no fallback rate.
    """
    valid_rates = rates.filter(
        (F.col("fromcurrencycode") == base_currency) & (F.col("averagerate") > 0)
    )
    latest_headers = get_latest_headers(
        headers, "subtotal", "totaldue", "currencyrateid"
    )
    joined = latest_headers.join(
        valid_rates.select("currencyrateid", "tocurrencycode", "averagerate"),
        "currencyrateid",
        "left",
    )
    is_base_currency = F.isnull("currencyrateid")
    return joined.withColumn(
        "averagerate", F.when(is_base_currency, 1).otherwise(F.col("averagerate"))
    ).select(
        "salesorderid",
        "currencyrateid",
        F.when(is_base_currency, "base")
        .when(F.isnull("averagerate"), "no_rate")
        .otherwise("converted")
        .alias("rate_status"),
        F.when(is_base_currency, base_currency)
        .otherwise(F.col("tocurrencycode"))
        .alias("currencycode"),
        "averagerate",
        "subtotal",
        "totaldue",
        *(
            divide_half_up(column, "averagerate").alias(f"{column}_base")
            for column in ("subtotal", "totaldue")
        ),
    )
