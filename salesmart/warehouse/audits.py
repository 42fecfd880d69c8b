"""Data quality audits that check warehouse tables against their declared rules, keys and formulas."""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame

from salesmart.functions.money import AMOUNT_TYPE
from salesmart.operators.keys import (
    check_keys,
    find_key_conflicts,
    find_missing_parent_ids,
)
from salesmart.operators.quality import (
    find_rule_violations,
    prepend_literal_columns,
    union_by_name,
    count_rule_violations,
)
from salesmart.warehouse.extracts import valid_rows
from salesmart.warehouse.layouts import LAYOUTS, get_declared_keys
from salesmart.warehouse.model import Warehouse
from salesmart.warehouse.records import DELIVERED_EXTRACTS

# Maps each order source table to the extract layout that defines its key and rules.
ORDER_TABLES = {
    "sales_order_header": LAYOUTS["SalesOrderHeader"],
    "sales_order_detail": LAYOUTS["SalesOrderDetail"],
}

# Validation rules applied to each element of an employee's array columns.
STAFF_ARRAY_RULES = {
    "departmenthistory": "item.enddate >= item.startdate",
    "quotahistory": "item.salesquota > 0",
}


def _get_extract_rules(extract: str, *rule_names: str) -> dict[str, str]:
    return {name: LAYOUTS[extract].rules[name] for name in rule_names}


MASTER_DATA_RULES = {
    "products": {
        "productname": "length(productname) <= 50",
        **_get_extract_rules(
            "Product",
            "safetystocklevel",
            "reorderpoint",
            "weight",
            "standardcost",
            "listprice",
        ),
        **_get_extract_rules("Product", "productline", "sellenddate"),
    },
    "business_entities": {
        "name_present": """
            if(entitykind = 'person', firstname IS NOT NULL AND lastname IS NOT NULL, businessname IS NOT NULL)""",
        "name_length": "greatest(length(firstname), length(middlename), length(lastname), length(businessname)) <= 50",
        "phone_length": "forall(phones, phone -> length(phone.phonenumber) <= 25)",
        **_get_extract_rules("Person", "persontype", "emailpromotion"),
        **_get_extract_rules("Vendor", "creditrating"),
    },
}

# Maps each parent entity to the foreign key columns that reference it.
FOREIGN_KEY_COLUMNS = {
    "order": ["sales_order_detail.salesorderid"],
    "product": ["sales_order_detail.productid"],
    "customer": ["sales_order_header.customerid"],
    "sales_person": ["sales_order_header.salespersonid"],
    "territory": ["sales_order_header.territoryid"],
    "address": [
        "sales_order_header.billtoaddressid",
        "sales_order_header.shiptoaddressid",
    ],
    "model": ["products.productmodelid"],
    "subcategory": ["products.productsubcategoryid"],
    "entity": ["addresses.businessentityid", "business_entities.contactofid"],
    "state": ["addresses.stateprovinceid"],
}

# Extracts that contain amounts or quantities computed from their other fields.
COMPUTED_COLUMN_EXTRACTS = ("PurchaseOrderDetail", "PurchaseOrderHeader", "WorkOrder")


def find_order_rule_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row for each rule violated by an order header or line."""
    return union_by_name(
        prepend_literal_columns(
            find_rule_violations(
                warehouse.table(table), layout.rules, [*layout.key, "rowguid"]
            ),
            table_name=table,
        )
        for table, layout in ORDER_TABLES.items()
    ).select("table_name", "rule_name", "salesorderid", "salesorderdetailid", "rowguid")


def find_duplicate_order_keys(warehouse: Warehouse) -> DataFrame:
    """Return duplicate order keys with their total and distinct row counts."""
    return union_by_name(
        prepend_literal_columns(
            find_key_conflicts(warehouse.table(table), layout.key), table_name=table
        )
        for table, layout in ORDER_TABLES.items()
    ).select(
        "table_name", "salesorderid", "salesorderdetailid", "key_rows", "distinct_rows"
    )


def find_staff_rule_violations(employees: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return one row per employee and violated rule; for arrays, ``violations`` counts the invalid elements."""
    rules = {**LAYOUTS["Employee"].rules, **LAYOUTS["SalesPerson"].rules}
    count_exprs = {
        name: f"int(NOT ({rule.format(as_of=as_of)}))" for name, rule in rules.items()
    }
    count_exprs |= {
        name: f"array_size(filter({name}, item -> NOT ({rule})))"
        for name, rule in STAFF_ARRAY_RULES.items()
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in count_exprs.items())
    violations_df = employees.selectExpr(
        "businessentityid",
        f"stack({len(count_exprs)}, {stack_args}) AS (rule_name, violations)",
    )
    return violations_df.filter("violations > 0")


def check_master_data_quality(warehouse: Warehouse) -> DataFrame:
    """Count violations per rule for products and business entities."""
    return union_by_name(
        prepend_literal_columns(
            count_rule_violations(warehouse.table(table), rules), table_name=table
        )
        for table, rules in MASTER_DATA_RULES.items()
    )


def find_orphaned_references(warehouse: Warehouse) -> DataFrame:
    """Return foreign key values that have no parent row, with the row count for each."""
    parent_keys = {
        "order": warehouse.order_headers().select("salesorderid"),
        "product": warehouse.products().select("productid"),
        "customer": warehouse.table("business_entities").select("customerid"),
        "sales_person": warehouse.sales_people().select("businessentityid"),
        "territory": warehouse.territories().select("territoryid"),
        "address": warehouse.addresses().select("addressid"),
        "model": warehouse.product_models().select("productmodelid"),
        "subcategory": warehouse.subcategories().select("productsubcategoryid"),
        "entity": warehouse.table("business_entities").select("businessentityid"),
        "state": warehouse.states().select("stateprovinceid"),
    }
    return find_missing_parent_ids(warehouse.table, parent_keys, FOREIGN_KEY_COLUMNS)


def extract_key_checks(
    lines: DataFrame, extracts: tuple[str, ...] = DELIVERED_EXTRACTS
) -> DataFrame:
    """Check the given extracts' primary keys and the foreign keys between them, using only valid records."""
    return check_keys(
        {extract: valid_rows(lines, extract) for extract in extracts},
        get_declared_keys(extracts),
    )


def audit_computed_columns(
    lines: DataFrame, extracts: Iterable[str] = COMPUTED_COLUMN_EXTRACTS
) -> DataFrame:
    """Return computed column values that are missing in the source or differ from their formula's exact result."""

    def recompute_columns(extract: str) -> DataFrame:
        formulas = {
            name: field.formula
            for name, field in LAYOUTS[extract].fields.items()
            if field.formula
        }
        stack_args = ", ".join(
            f"'{name}', cast({name} AS {AMOUNT_TYPE}), cast({formula} AS {AMOUNT_TYPE})"
            for name, formula in formulas.items()
        )
        stack_expr = f"stack({len(formulas)}, {stack_args}) AS (column_name, delivered_value, computed_value)"
        return valid_rows(lines, extract).selectExpr(
            "folder AS table_name", "file_name", "line_no", stack_expr
        )

    return (
        union_by_name(map(recompute_columns, extracts))
        .filter("delivered_value IS DISTINCT FROM computed_value")
        .select(
            "table_name",
            "column_name",
            "file_name",
            "line_no",
            "delivered_value",
            "computed_value",
        )
    )
