"""Sales totals and quota attainment by salesperson."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import fiscal_year_sql
from salesmart.functions.money import AMOUNT_TYPE, zero_if_null, total
from salesmart.operators.joins import lookup_join
from salesmart.sales.orders import get_latest_headers
from salesmart.warehouse.model import Warehouse

CROSSTAB_YEARS = (2012, 2013, 2014)


def _get_salespeople(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.sales_people()
        .join(warehouse.territories(), "territoryid")
        .join(warehouse.persons(), "businessentityid")
        .selectExpr(
            "businessentityid AS salespersonid",
            "concat(firstname, ' ', coalesce(middlename || ' ', ''), lastname) AS fullname",
            "jobtitle",
            "territoryname AS salesterritory",
        )
    )


def _get_salesperson_orders(warehouse: Warehouse) -> DataFrame:
    orders = warehouse.order_headers().filter("salespersonid IS NOT NULL")
    return orders.selectExpr(
        "salespersonid",
        f"{fiscal_year_sql('orderdate')} AS fiscalyear",
        "subtotal AS salestotal",
    )


def _sum_amounts(
    orders: DataFrame, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    totals = orders.groupBy(*keys).sum(*amount_columns)
    return totals.selectExpr(
        *keys,
        *(
            f"cast(`sum({column})` AS {AMOUNT_TYPE}) AS {column}"
            for column in amount_columns
        ),
    )


def fiscal_year_sales(warehouse: Warehouse) -> DataFrame:
    """Sum order subtotals by fiscal year for each salesperson with a territory, including all order revisions."""
    totals = _sum_amounts(
        _get_salesperson_orders(warehouse),
        ["salespersonid", "fiscalyear"],
        ["salestotal"],
    )
    return _get_salespeople(warehouse).join(totals, "salespersonid")


def fiscal_year_crosstab(
    warehouse: Warehouse, years: Sequence[int] = CROSSTAB_YEARS
) -> DataFrame:
    """Pivot ``fiscal_year_sales`` to one column per given year, keeping salespeople with sales only in other years."""
    year_exprs = {
        f"fy{year}": f"if(fiscalyear = {year}, salestotal, NULL) AS fy{year}"
        for year in years
    }
    sales_by_year = _get_salesperson_orders(warehouse).selectExpr(
        "salespersonid", *year_exprs.values()
    )
    crosstab = _get_salespeople(warehouse).join(
        _sum_amounts(sales_by_year, ["salespersonid"], list(year_exprs)),
        "salespersonid",
    )
    order_by = ["unnamed", "fullname", "salesterritory", "salespersonid"]
    return (
        crosstab.selectExpr("*", "fullname IS NULL AS unnamed")
        .orderBy(order_by)
        .drop("unnamed")
    )


def compute_quota_attainment(employees: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute sales and attainment per quota period, using the latest revision of each order.

    A period runs from its quota date up to, but not including, the salesperson's next quota date.
    """
    salespeople = employees.filter("salespersonflag").selectExpr(
        "businessentityid AS salespersonid", "quotahistory"
    )
    quotas = (
        salespeople.selectExpr("salespersonid", "inline(quotahistory)")
        .filter("quotadate IS NOT NULL")
        .groupBy("salespersonid", "quotadate")
        .agg(F.max("salesquota").alias("salesquota"))
    )
    # Look up each order's period in the salesperson's array of quota dates to avoid a range join.
    quota_dates = salespeople.selectExpr(
        "salespersonid", "quotahistory.quotadate AS quotadates"
    )
    period_start = F.expr(
        "array_max(filter(quotadates, quotadate -> quotadate <= orderdate)) AS quotadate"
    )
    period_sales = (
        get_latest_headers(headers, "subtotal", "orderdate", "salespersonid")
        .filter("salespersonid IS NOT NULL")
        .groupBy("salespersonid", "orderdate")
        .agg(F.count("*").alias("orders"), total("subtotal").alias("subtotal"))
        .transform(lookup_join, quota_dates, ["salespersonid"], "inner")
        .select("salespersonid", period_start, "orders", "subtotal")
        .groupBy("salespersonid", "quotadate")
        .agg(
            F.sum("orders").alias("order_count"), total("subtotal").alias("salestotal")
        )
    )
    return (
        quotas.join(period_sales, ["salespersonid", "quotadate"], "left")
        .withColumns(
            {
                "order_count": F.zeroifnull("order_count"),
                "salestotal": zero_if_null("salestotal"),
            }
        )
        .withColumn(
            "attainment",
            F.expr("if(salesquota > 0, double(salestotal) / double(salesquota), NULL)"),
        )
    )
