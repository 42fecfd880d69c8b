"""Calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_YEAR_OFFSET_MONTHS = 6


def fiscal_year(timestamp: str) -> Column:
    """Return the July-to-June fiscal year, labeled by the calendar year it ends in."""
    return F.expr(fiscal_year_sql(timestamp))


def fiscal_year_sql(timestamp: str) -> str:
    """Return ``fiscal_year`` as a SQL expression."""
    return f"year(add_months(to_date({timestamp}), {FISCAL_YEAR_OFFSET_MONTHS}))"


def month_start(timestamp: str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(F.to_date(timestamp), "month")


def wall_clock_micros(timestamp: str) -> Column:
    """Return wall-clock microseconds since the epoch, without the DST adjustment ``timestampdiff`` would apply."""
    minutes = f"(unix_date(to_date({timestamp})) * 24L + hour({timestamp})) * 60 + minute({timestamp})"
    return F.expr(
        f"({minutes}) * 60000000 + bigint(extract(SECOND FROM {timestamp}) * 1000000)"
    )
