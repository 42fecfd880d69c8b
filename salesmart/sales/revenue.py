"""Revenue aggregations by product, period and territory. Duplicate rows and negative values are included."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import fiscal_year, month_start
from salesmart.functions.money import line_amount, total
from salesmart.operators.joins import lookup_join
from salesmart.warehouse.model import Warehouse

UNKNOWN_CATEGORY = "Unknown Category"

Level = Literal["subcategory", "category"]


def with_category(
    df: DataFrame, warehouse: Warehouse, level: Level = "subcategory"
) -> DataFrame:
    """Add each product's ``category`` name at the given hierarchy level, or ``UNKNOWN_CATEGORY`` if unmatched."""
    categories = warehouse.subcategories()
    if level == "category":
        categories = categories.join(warehouse.categories(), "productcategoryid")
    category_lookup = (
        warehouse.products()
        .join(categories, "productsubcategoryid")
        .selectExpr("productid", f"{level} AS category")
    )
    return df.join(category_lookup, "productid", "left").fillna(
        {"category": UNKNOWN_CATEGORY}
    )


def line_total_aggregates() -> list[Column]:
    """Return the order line aggregate expressions for ``total_revenue`` (before discounts) and ``units_ordered``."""
    return [
        total(line_amount()).alias("total_revenue"),
        F.sum("orderqty").alias("units_ordered"),
    ]


def _year_month_columns() -> list[Column]:
    return [
        F.year("modifieddate").alias("year"),
        F.month("modifieddate").alias("month"),
    ]


def by_category(
    lines: DataFrame, warehouse: Warehouse, level: Level = "subcategory"
) -> DataFrame:
    """Aggregate revenue and units by category, pre-aggregating by product to avoid join skew from best sellers."""
    product_totals = with_category(
        lines.groupBy("productid").agg(*line_total_aggregates()), warehouse, level
    )
    return product_totals.groupBy("category").agg(
        total("total_revenue").alias("total_revenue"),
        F.sum("units_ordered").alias("units_ordered"),
    )


def aggregate_revenue_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and units by the calendar month of each line's ``modifieddate``."""
    return lines.groupBy(_year_month_columns()).agg(*line_total_aggregates())


def due_by_territory(headers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sum the amount due by territory name and month, grouping unmatched territories under a null name."""
    return (
        headers.groupBy("territoryid", *_year_month_columns())
        .agg(total("totaldue").alias("total_due"))
        .join(warehouse.territories(), "territoryid", "left")
        .groupBy(F.col("territoryname").alias("territory_name"), "year", "month")
        .agg(total("total_due").alias("total_due"))
    )


def compute_category_shares(warehouse: Warehouse) -> DataFrame:
    """Compute revenue, units, order count and share of annual revenue by top-level category and fiscal year."""
    annual_revenue = F.sum("total_revenue").over(Window.partitionBy("fiscalyear"))
    # Distinct order counts are not additive across products, so join before aggregating; AQE handles the skew.
    return (
        with_category(warehouse.order_lines(), warehouse, "category")
        .groupBy("category", fiscal_year("modifieddate").alias("fiscalyear"))
        .agg(
            *line_total_aggregates(),
            F.count_distinct("salesorderid").alias("order_count"),
        )
        .withColumn(
            "revenue_share",
            F.try_divide(
                F.col("total_revenue").cast("double"), annual_revenue.cast("double")
            ),
        )
    )


def compute_monthly_margins(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's monthly revenue, cost and margin, using the cost effective on each line's date.

    Overlapping cost periods are resolved by latest start date, then highest cost. Lines with no
    matching period fall back to the product's standard cost and are counted in ``fallback_lines``.
    """
    daily_totals = lines.groupBy(
        "productid", F.to_date("modifieddate").alias("day")
    ).agg(*line_total_aggregates(), F.count("*").alias("lines"))
    # Sort each product's cost periods by precedence once, so that each daily lookup can take the first match.
    sorted_periods_sql = """
        sort_array(transform(
            filter(costhistory, period -> period.startdate IS NOT NULL AND period.standardcost IS NOT NULL),
            period -> struct(period.startdate, period.standardcost AS cost,
                             date(period.startdate) AS first_day, date(period.enddate) AS last_day)
        ), false) AS periods"""
    effective_cost_sql = "get(filter(periods, period -> period.first_day <= day AND day <= nvl(period.last_day, day)), 0).cost"
    return (
        lookup_join(
            daily_totals,
            products.selectExpr("productid", "standardcost", sorted_periods_sql),
            ["productid"],
            "inner",
        )
        .withColumn("period_cost", F.expr(effective_cost_sql))
        .groupBy("productid", month_start("day").alias("month_start"))
        .agg(
            total("total_revenue").alias("revenue"),
            total(F.expr("units_ordered * coalesce(period_cost, standardcost)")).alias(
                "total_cost"
            ),
            F.expr("sum(if(period_cost IS NULL, lines, 0)) AS fallback_lines"),
        )
        .withColumn("margin", F.col("revenue") - F.col("total_cost"))
        .select(
            "productid",
            "month_start",
            "revenue",
            "total_cost",
            "margin",
            "fallback_lines",
        )
    )


def unsold_products(warehouse: Warehouse) -> DataFrame:
    """Return finished goods with no matching order lines."""
    return (
        warehouse.products()
        .filter("finishedgoodsflag")
        .join(
            warehouse.order_lines().select("productid").distinct(),
            "productid",
            "left_anti",
        )
        .join(warehouse.subcategories(), "productsubcategoryid", "left")
        .selectExpr("productid", "productname", "listprice", "subcategory AS category")
        .fillna({"category": UNKNOWN_CATEGORY})
    )
