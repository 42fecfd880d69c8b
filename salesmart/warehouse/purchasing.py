"""Load purchase orders with defaults, summarize vendor receipts and identify products to reorder."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import amount_due, line_amount, total
from salesmart.operators.joins import lookup_join
from salesmart.operators.latest import deduplicate_by_max
from salesmart.sinks.catalog import Database
from salesmart.sinks.workspace import stash
from salesmart.warehouse.extracts import (
    RECENCY_COLUMNS,
    parse_and_validate_lines,
    get_latest_records,
)
from salesmart.warehouse.layouts import LAYOUTS
from salesmart.warehouse.records import parse_records


def load_orders_with_defaults(
    raw_lines: DataFrame, database: Database, load_time: datetime.datetime
) -> DataFrame:
    """Load purchase order headers with empty fields defaulted and ``totaldue`` recomputed."""
    validated_orders = parse_and_validate_lines(
        raw_lines, "PurchaseOrderHeader", load_time, fill_defaults=True
    )
    return database.replace_with_quarantine(
        "purchaseorderheader_completed",
        validated_orders.withColumn("totaldue", amount_due()),
        "Orders placed with vendors, with defaults filled in.",
    )


def summarize_vendor_receipts(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate order count, purchase value, stocked quantity and rejection rate by vendor.

    Headers and details are first deduplicated to the latest record per key.
    """
    line_key = LAYOUTS["PurchaseOrderDetail"].key
    order_lines = details.select(
        *line_key,
        *RECENCY_COLUMNS,
        line_amount().alias("value"),
        "receivedqty",
        "rejectedqty"
    )
    order_totals = (
        deduplicate_by_max(order_lines, line_key, RECENCY_COLUMNS)
        .groupBy("purchaseorderid")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("value", "receivedqty", "rejectedqty")
            )
        )
    )
    latest_headers = deduplicate_by_max(
        headers.select("purchaseorderid", *RECENCY_COLUMNS, "vendorid"),
        ["purchaseorderid"],
        RECENCY_COLUMNS,
    )
    return (
        order_totals.join(latest_headers, "purchaseorderid")
        .groupBy("vendorid")
        .agg(
            F.count("*").alias("order_count"),
            total("value").alias("purchase_value"),
            total(F.expr("receivedqty - rejectedqty")).alias("stocked_qty"),
            F.expr(
                "try_divide(double(sum(rejectedqty)), double(sum(receivedqty))) AS rejection_rate"
            ),
        )
    )


def find_products_to_reorder(raw_lines: DataFrame) -> DataFrame:
    """Return products with stock at or below their reorder point, each with its cheapest active vendor.

    Price ties are broken by shortest lead time, then lowest vendor ID.
    """
    records = stash(
        parse_records(
            raw_lines, ["Product", "ProductInventory", "ProductVendor", "Vendor"]
        )
    )
    products = get_latest_records(
        records, "Product", "name", "makeflag", "reorderpoint", "safetystocklevel"
    )
    inventory_by_product = get_latest_records(
        records, "ProductInventory", "quantity"
    ).groupBy("productid")
    product_vendors = get_latest_records(
        records, "ProductVendor", "standardprice", "averageleadtime", "onorderqty"
    )
    vendors = get_latest_records(records, "Vendor", "activeflag")
    best_vendor_expr = F.expr(
        "min(struct(standardprice, averageleadtime, businessentityid)) FILTER (WHERE activeflag) AS best"
    )
    vendors_by_product = lookup_join(
        product_vendors, vendors, ["businessentityid"]
    ).groupBy("productid")
    return (
        products.join(
            inventory_by_product.agg(F.sum("quantity").alias("on_hand_qty")),
            "productid",
            "left",
        )
        .join(
            vendors_by_product.agg(
                F.sum("onorderqty").alias("on_order_qty"), best_vendor_expr
            ),
            "productid",
            "left",
        )
        .fillna(0, ["on_hand_qty", "on_order_qty"])
        .filter("on_hand_qty <= reorderpoint")
        .selectExpr(
            "productid",
            "name AS productname",
            "if(makeflag, 'make', 'buy') AS action",
            "reorderpoint",
            "on_hand_qty",
            "on_order_qty",
            "on_hand_qty < safetystocklevel AS below_safety_stock",
            "best.businessentityid AS vendorid",
            "best.standardprice",
            "best.averageleadtime",
        )
    )
