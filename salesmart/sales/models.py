"""Sales table definitions: two order staging tables and three summary tables built from them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from salesmart.operators.keys import find_duplicate_keys
from salesmart.operators.quality import (
    prepend_literal_columns,
    union_by_name,
    count_rule_violations,
)
from salesmart.sales import revenue
from salesmart.sinks.catalog import Database, with_column_comments
from salesmart.warehouse.model import Warehouse


@dataclass(frozen=True)
class Model:
    """A table definition with column descriptions and a SQL ``amount`` expression for reconciling totals."""

    name: str
    description: str
    columns: Mapping[str, str]
    amount: str

    def described(self, df: DataFrame) -> DataFrame:
        """Select the model's columns and attach their descriptions as column comments."""
        return with_column_comments(df.select(*self.columns), self.columns)

    def store(self, df: DataFrame, database: Database) -> DataFrame:
        """Overwrite the model's table with ``df`` and return the stored table."""
        return database.replace(self.name, self.described(df), self.description)


@dataclass(frozen=True)
class StagingModel(Model):
    """An unfiltered copy of a source table, with its expected primary key and column tests."""

    source: Callable[[Warehouse], DataFrame]
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()

    @property
    def repeats_table(self) -> str:
        """Name of the table that lists duplicate keys."""
        return f"{self.name}_repeated_keys"

    def build(self, warehouse: Warehouse, database: Database) -> DataFrame:
        """Rebuild the staging table from its source and return it."""
        return self.store(self.source(warehouse), database)

    def check_key(self, database: Database) -> DataFrame:
        """Overwrite ``repeats_table`` with the staging table's duplicate keys and return it."""
        return database.replace(
            self.repeats_table, find_duplicate_keys(database.table(self.name), self.key)
        )


@dataclass(frozen=True)
class Summary(Model):
    """An aggregate table built from a staging table."""

    staging: StagingModel
    summarise: Callable[[DataFrame, Warehouse], DataFrame]

    def build(self, warehouse: Warehouse, database: Database) -> DataFrame:
        """Rebuild the summary table from the stored staging table and return it."""
        return self.store(
            self.summarise(database.table(self.staging.name), warehouse), database
        )

    def build_from_source(self, warehouse: Warehouse, database: Database) -> DataFrame:
        """Like ``build``, but read the source directly to avoid the cost of staging for a single summary."""
        return self.store(
            self.summarise(self.staging.source(warehouse), warehouse), database
        )


_AUDIT_COLUMNS = {
    "rowguid": "Identifier of the row across systems.",
    "modifieddate": "When the row last changed.",
}
_MONTH_COLUMNS = {
    "year": "Calendar year of the rows' last change.",
    "month": "Its month, from 1 to 12.",
}
_LINE_TOTAL_COLUMNS = {
    "total_revenue": "Quantity times unit price, before discounts.",
    "units_ordered": "Quantity ordered.",
}

ORDER_HEADER_STAGING = StagingModel(
    name="salesorderheader",
    description="Every revision of every sales order.",
    columns={
        "salesorderid": "The order; meant to be unique.",
        "revisionnumber": "Rises each time the order is changed.",
        "orderdate": "When the order was placed.",
        "duedate": "When the customer expects it.",
        "shipdate": "When it left, if it has.",
        "status": "Processing stage from 0 to 8; 5 is shipped.",
        "onlineorderflag": "Whether the customer ordered online rather than through a sales person.",
        "purchaseordernumber": "The customer's own reference.",
        "accountnumber": "The ledger account that is charged.",
        "customerid": "The customer account that ordered.",
        "salespersonid": "The employee who took the order.",
        "territoryid": "The sales territory that is credited.",
        "billtoaddressid": "Where the invoice goes.",
        "shiptoaddressid": "Where the goods go.",
        "shipmethodid": "The carrier.",
        "creditcardid": "The card that was charged.",
        "creditcardapprovalcode": "The card issuer's authorisation.",
        "currencyrateid": "The exchange rate that was applied.",
        "subtotal": "Value of the lines after discounts.",
        "taxamt": "Tax charged.",
        "freight": "Shipping charged.",
        "totaldue": "Subtotal plus tax plus freight.",
        "ordercomment": "Free remarks.",
        **_AUDIT_COLUMNS,
    },
    amount="totaldue",
    source=lambda warehouse: warehouse.order_headers(),
    key=("salesorderid",),
    not_null=("salesorderid", "orderdate"),
    unique=("salesorderid",),
)

ORDER_DETAIL_STAGING = StagingModel(
    name="salesorderdetail",
    description="The lines of the sales orders.",
    columns={
        "salesorderid": "The order; first part of the key.",
        "salesorderdetailid": "The line; second part of the key.",
        "carriertrackingnumber": "The carrier's parcel reference.",
        "orderqty": "Units ordered.",
        "productid": "The product sold.",
        "specialofferid": "The offer that was applied.",
        "unitprice": "Price of one unit before discount.",
        "unitpricediscount": "Discount as a fraction of the price.",
        **_AUDIT_COLUMNS,
    },
    amount="orderqty * unitprice",
    source=lambda warehouse: warehouse.order_lines(),
    key=("salesorderid", "salesorderdetailid"),
    not_null=("salesorderid", "salesorderdetailid", "productid"),
)

CATEGORY_SUMMARY = Summary(
    name="category_details",
    description="Revenue and units per product subcategory.",
    columns={"category": "Name of the subcategory.", **_LINE_TOTAL_COLUMNS},
    amount="total_revenue",
    staging=ORDER_DETAIL_STAGING,
    summarise=revenue.by_category,
)

MONTHLY_SUMMARY = Summary(
    name="monthly_order_average",
    description="Revenue and units per month; these are totals, despite the name.",
    columns={**_MONTH_COLUMNS, **_LINE_TOTAL_COLUMNS},
    amount="total_revenue",
    staging=ORDER_DETAIL_STAGING,
    summarise=lambda lines, warehouse: revenue.aggregate_revenue_by_month(lines),
)

TERRITORY_SUMMARY = Summary(
    name="territory_details",
    description="Amount due per sales territory and month.",
    columns={
        "territory_name": "Name of the territory, if known.",
        **_MONTH_COLUMNS,
        "total_due": "Amount due.",
    },
    amount="total_due",
    staging=ORDER_HEADER_STAGING,
    summarise=revenue.due_by_territory,
)

STAGING = (ORDER_HEADER_STAGING, ORDER_DETAIL_STAGING)
SUMMARIES = (CATEGORY_SUMMARY, MONTHLY_SUMMARY, TERRITORY_SUMMARY)


class ColumnTests:
    """Run each staging model's not-null and uniqueness tests on the DataFrame returned by ``read_model``."""

    def __init__(self, read_model: Callable[[StagingModel], DataFrame]):
        results = union_by_name(
            prepend_literal_columns(
                _run_column_tests(model, read_model(model)), model=model.name
            )
            for model in STAGING
        )
        self.results = results.selectExpr(
            "model", "column_name", "test", "failures", "failures = 0 AS passed"
        )

    @cached_property
    def passed(self) -> bool:
        """Whether every test passed."""
        return self.results.filter("NOT passed").isEmpty()


def _run_column_tests(model: StagingModel, df: DataFrame) -> DataFrame:
    null_counts = count_rule_violations(
        df, {column: f"{column} IS NOT NULL" for column in model.not_null}
    )
    results = [
        null_counts.selectExpr(
            "rule_name AS column_name", "'not_null' AS test", "violations AS failures"
        )
    ]
    for column in model.unique:
        duplicate_counts = find_duplicate_keys(
            df.dropna(subset=column), [column]
        ).selectExpr("count(*) AS failures")
        results.append(
            prepend_literal_columns(duplicate_counts, column_name=column, test="unique")
        )
    return union_by_name(results)
