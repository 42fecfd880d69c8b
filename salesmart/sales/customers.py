"""Customer metrics by sales territory and survey demographics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import fiscal_year
from salesmart.functions.money import zero_if_null, total
from salesmart.operators.joins import lookup_join
from salesmart.operators.shredding import Item, shred
from salesmart.sales.orders import get_latest_headers
from salesmart.warehouse.model import Warehouse

PROFILE_ITEMS = {"yearlyincome": Item("YearlyIncome"), "occupation": Item("Occupation")}

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def aggregate_revenue_by_profile(warehouse: Warehouse) -> DataFrame:
    """Aggregate individual customers, buyers, orders and revenue by income band and occupation.

    Only the latest revision of each order is included.
    """
    customers = warehouse.individual_customers().select("customerid", "demographics")
    customer_totals = (
        get_latest_headers(warehouse.order_headers(), "subtotal", "customerid")
        .groupBy("customerid")
        .agg(F.count("*").alias("orders"), total("subtotal").alias("spent"))
    )
    return (
        lookup_join(
            shred(customers, "demographics", "IndividualSurvey", PROFILE_ITEMS),
            customer_totals,
            ["customerid"],
        )
        .groupBy(*PROFILE_ITEMS)
        .agg(
            F.count("*").alias("customer_count"),
            F.count("orders").alias("buyer_count"),
            F.zeroifnull(F.sum("orders")).alias("order_count"),
            zero_if_null(F.sum("spent")).alias("salestotal"),
        )
    )


def estimate_distinct_customers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct buyers per territory and fiscal year, plus an all-years rollup with a null year.

    One HyperLogLog sketch is built per territory and year; the rollups merge those sketches.
    """
    sketches = (
        warehouse.order_headers()
        .filter("orderdate IS NOT NULL")
        .groupBy("territoryid", fiscal_year("orderdate").alias("fiscalyear"))
        .agg(
            F.count("*").alias("header_rows"),
            F.hll_sketch_agg("customerid", SKETCH_BITS).alias("customers"),
        )
        .join(
            warehouse.territories().withColumnRenamed(
                "territoryname", "territory_name"
            ),
            "territoryid",
            "left",
        )
    )
    grouping_sets = [["territory_name", "fiscalyear"], ["territory_name"]]
    return sketches.groupingSets(grouping_sets, "territory_name", "fiscalyear").agg(
        F.sum("header_rows").alias("header_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    )
