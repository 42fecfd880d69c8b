"""Forecast monthly units per subcategory from level, trend and seasonality.

The level is the mean of the last twelve months. The trend is the exponentially weighted mean of the
monthly year-over-year changes across the full history. Seasonality is an annual harmonic fitted to
the deviations from that trend line, plus each calendar month's residual, scaled by how consistently
it recurs across years. Trend and seasonality estimates for a low-volume subcategory are mostly
noise, so both are shrunk towards the pooled estimates for all subcategories, using the order line
count as the credibility weight.

The first aggregation leaves one row per subcategory and month, which bounds every window partition.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sales.revenue import with_category
from salesmart.warehouse.model import Warehouse

# Order line count at which the subcategory estimate and the pooled estimate have equal weight.
CREDIBILITY_LINE_COUNT = 10_000
# Weight of a month relative to the same month one year later.
YEARLY_DECAY = 0.5

_CATEGORY_WINDOW = "OVER (PARTITION BY category)"
_SEASONAL_WINDOW = "OVER (PARTITION BY category, pmod(month, 12))"
_ALL_CATEGORIES_WINDOW = "OVER (PARTITION BY month)"


def forecast_demand(
    warehouse: Warehouse, cutoff: datetime.date, horizon_months: int = 3
) -> DataFrame:
    """Return monthly ``forecast_units`` and ``actual_units`` from ``cutoff``, fitting only on earlier order lines.

    The trend requires more than a year of history, and seasonality requires at least a year.
    """
    if cutoff.day != 1 or horizon_months < 1:
        raise ValueError(
            "a forecast starts on the first of a month and covers at least one"
        )
    return (
        _with_seasonality(
            _with_trend(_aggregate_monthly_units(warehouse, cutoff, horizon_months))
        )
        .filter("month >= 0")
        .selectExpr(
            "category",
            f"add_months(DATE '{cutoff}', month) AS month_start",
            "units AS actual_units",
            "greatest(0, trend) * greatest(0, 1 + season) AS forecast_units",
        )
    )


def _aggregate_monthly_units(
    warehouse: Warehouse, cutoff: datetime.date, horizon_months: int
) -> DataFrame:
    """Build a zero-filled monthly series of units for each subcategory with sales before the cutoff.

    Every series starts at the earliest sale in any subcategory. ``month`` is the offset from the cutoff (month 0).
    """
    month_offset = F.expr(
        f"(year(modifieddate) - {cutoff.year}) * 12 + month(modifieddate) - {cutoff.month} AS month"
    )
    product_totals = (
        warehouse.order_lines()
        .groupBy("productid", month_offset)
        .agg(F.sum("orderqty").alias("units"), F.count("*").alias("lines"))
    )
    return (
        with_category(product_totals, warehouse)
        .groupBy("category", "month")
        .agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"))
        .groupBy("category")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, units))) AS sold"),
            F.expr("sum(if(month BETWEEN -12 AND -1, units, 0)) AS last_year"),
            F.expr("sum(if(month < 0, lines, 0)) AS lines"),
            F.min("month").alias("first_month"),
        )
        .filter("first_month < 0")
        .selectExpr(
            "*", "-min(first_month) OVER (PARTITION BY first_month < 0) AS span"
        )
        .selectExpr("*", f"explode(sequence(-span, {horizon_months - 1})) AS month")
        .selectExpr(
            "* EXCEPT (sold)",
            "zeroifnull(sold[month]) AS units",
            "if(month - 12 >= -span, zeroifnull(sold[month]) - zeroifnull(sold[month - 12]), NULL) AS change",
            f"if(month < 0, pow({YEARLY_DECAY}, -month / 12), 0) AS weight",
        )
    )


def _with_trend(df: DataFrame) -> DataFrame:
    growth_rate = (
        f"greatest(-1, least(1, {_blended_ratio_sql('yearly_change', 'last_year')}))"
    )
    yearly_changes = df.selectExpr(
        "*",
        f"12 * zeroifnull({_weighted_mean_sql('change', _CATEGORY_WINDOW)}) AS yearly_change",
    )
    # The trailing 12-month mean is centred 6.5 months before the cutoff.
    return yearly_changes.selectExpr(
        "*",
        f"last_year / least(span, 12) * (1 + {growth_rate} * (month + 6.5) / 12) AS trend",
    )


def _with_seasonality(df: DataFrame) -> DataFrame:
    def last_year_mean_sql(expr: str) -> str:
        return f"avg(if(month BETWEEN -12 AND -1, {expr}, NULL)) {_CATEGORY_WINDOW}"

    deviation = f"CASE WHEN month < 0 AND span >= 12 THEN {_blended_ratio_sql('units - trend', 'trend')} END"
    fourier_terms = ("cos(month * pi() / 6)", "sin(month * pi() / 6)")
    harmonic = " + ".join(
        f"2 * {term} * {last_year_mean_sql(f'usual * {term}')}"
        for term in fourier_terms
    )
    variance = _weighted_mean_sql("pow(deviation - usual, 2)", _SEASONAL_WINDOW)
    sampling_variance = (
        f"try_divide({variance}, count(deviation) {_SEASONAL_WINDOW} - 1)"
    )
    residual_weight = f"1 - try_divide({last_year_mean_sql('noise')}, {last_year_mean_sql('pow(usual - wave, 2)')})"
    return (
        # Deviations are relative to the trend, so down-weight them where a low trend makes them unreliable.
        df.withColumns(
            {
                "deviation": F.expr(deviation),
                "weight": F.expr("weight * greatest(trend, 0)"),
            }
        )
        .selectExpr(
            "*", f"{_weighted_mean_sql('deviation', _SEASONAL_WINDOW)} AS usual"
        )
        .selectExpr("*", f"{harmonic} AS wave", f"{sampling_variance} AS noise")
        .selectExpr(
            "*",
            f"coalesce(wave + (usual - wave) * greatest(0, {residual_weight}), 0) AS season",
        )
    )


def _weighted_mean_sql(expr: str, window: str) -> str:
    return f"try_divide(sum(weight * {expr}) {window}, sum(if({expr} IS NULL, 0, weight)) {window})"


def _blended_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL that shrinks a subcategory's ratio towards the pooled ratio for all subcategories."""
    numerator_sum, denominator_sum = (
        f"sum({expr}) {_ALL_CATEGORIES_WINDOW}" for expr in (numerator, denominator)
    )
    pooled_ratio = (
        f"if({denominator_sum} > 0, try_divide({numerator_sum}, {denominator_sum}), 0)"
    )
    category_ratio = (
        f"if({denominator} > 0, try_divide({numerator}, {denominator}), {pooled_ratio})"
    )
    return f"(lines * {category_ratio} + {CREDIBILITY_LINE_COUNT} * {pooled_ratio}) / (lines + {CREDIBILITY_LINE_COUNT})"
