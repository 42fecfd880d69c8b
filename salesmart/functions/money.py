"""Exact decimal arithmetic for order amounts, and identifiers derived from order data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,4)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or null if there are no non-null values."""
    return F.sum(amount).cast(AMOUNT_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Return the amount, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT_TYPE)


def divide_half_up(amount: str, divisor: str) -> Column:
    """Divide an amount by a positive divisor, rounding once to four decimals with ties away from zero.

    Spark's decimal division already rounds, and double rounding can be off by one in the last digit.
    """
    numerator, denominator = (
        f"cast(abs({value}) * 10000 AS decimal(19))" for value in (amount, divisor)
    )
    fractional_part = (
        f"({numerator} % {denominator} * 20000 + {denominator}) div (2 * {denominator})"
    )
    integer_part = f"cast(({numerator} - {numerator} % {denominator}) / {denominator} AS decimal(19))"
    return F.expr(
        f"cast(({integer_part} + {fractional_part} * 0.0001) * if({amount} < 0, -1, 1) AS {AMOUNT_TYPE})"
    )


def line_amount() -> Column:
    """Return an order line's quantity times its unit price, before any discount."""
    return F.expr("orderqty * unitprice")


def discounted_total() -> Column:
    """Return the sum of order lines after discount, rounded once to four decimals.

    Spark would round the product of two ``decimal(19,4)`` values to six places. Expressing the
    discount factor in integer basis points keeps every line exact.
    """
    discount_factor_bps = "cast((1 - unitpricediscount) * 10000 AS decimal(20,0))"
    return F.expr(
        f"round(sum(orderqty * unitprice * {discount_factor_bps})) * 0.0001"
    ).cast(AMOUNT_TYPE)


def amount_due() -> Column:
    """Return the sum of subtotal, tax and freight."""
    return F.expr("subtotal + taxamt + freight").cast(AMOUNT_TYPE)


def order_number(order_id: str) -> Column:
    """Return the order id prefixed with ``SO``."""
    return F.concat(F.lit("SO"), F.col(order_id).cast("string"))


def account_number(customer_id: str) -> Column:
    """Return ``AW`` followed by the customer id, zero-padded to eight characters and never truncated."""
    digits = F.col(customer_id).cast("string")
    return F.concat(F.lit("AW"), F.repeat(F.lit("0"), 8 - F.length(digits)), digits)
