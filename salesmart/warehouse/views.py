"""Registry of the warehouse's report views: 19 computed on demand and two materialized."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from salesmart.operators.keys import find_duplicate_keys, with_key_row_count
from salesmart.sales import sellers
from salesmart.session import map_concurrently
from salesmart.sinks.catalog import Database, publish_view
from salesmart.sinks.view_text import ViewText
from salesmart.sources.tables import create_literal_df
from salesmart.warehouse import directories, production, staff, xml_views
from salesmart.warehouse.model import Warehouse

# The source tables that the reports read.
REPORT_SOURCES = (
    "business_entities",
    "addresses",
    "employees",
    "job_candidates",
    "products",
    "product_models",
    "sales_order_header",
    "code_lists",
)

# These functions use only methods that ``ViewText`` supports, so each can also generate the SQL for a permanent view.
VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "employee_directory": directories.employee_directory,
    "employee_current_department": staff.current_departments,
    "employee_department_history": staff.department_history,
    "individual_customer_directory": directories.individual_customer_directory,
    "sales_person_directory": directories.sales_person_directory,
    "store_contacts": directories.store_contacts,
    "store_addresses": directories.store_addresses,
    "vendor_contacts": directories.vendor_contacts,
    "vendor_addresses": directories.vendor_addresses,
    "person_contact_info": xml_views.person_contact_info,
    "person_demographics": xml_views.person_demographics,
    "store_demographics": xml_views.store_demographics,
    "candidate_profiles": xml_views.candidate_profiles,
    "candidate_employment": xml_views.candidate_employment,
    "candidate_education": xml_views.candidate_education,
    "product_model_catalog": xml_views.product_model_catalog,
    "product_model_instructions": xml_views.product_model_instructions,
    "sales_by_fiscal_year": sellers.fiscal_year_sales,
    "sales_fiscal_year_crosstab": sellers.fiscal_year_crosstab,
}


@dataclass(frozen=True)
class MaterializedView:
    """A view persisted as a table, with its expected unique key and whether to include ``key_rows``."""

    description: str
    rows: Callable[[Warehouse], DataFrame]
    key: tuple[str, ...]
    shows_key_rows: bool = False


MATERIALIZED_VIEWS = {
    "state_country": MaterializedView(
        "States with their countries.",
        directories.states_with_countries,
        ("stateprovinceid", "countryregioncode"),
    ),
    "product_descriptions": MaterializedView(
        "Products described in every language.",
        production.product_descriptions,
        ("cultureid", "productid"),
        True,
    ),
}


def register_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Register one of the ``VIEWS`` for SQL queries in this session and return it."""
    return publish_view(name, VIEWS[name](warehouse))


def refresh(warehouse: Warehouse, name: str, database: Database) -> DataFrame:
    """Overwrite one of the ``MATERIALIZED_VIEWS`` and its ``<name>_repeated_keys``; return the rows with ``key_rows``."""
    view = MATERIALIZED_VIEWS[name]
    view_df = database.replace(name, view.rows(warehouse), view.description)
    return with_key_row_count(
        view_df,
        database.replace(
            f"{name}_repeated_keys", find_duplicate_keys(view_df, view.key)
        ),
    )


def create_views(warehouse: Warehouse, database: Database) -> None:
    """Create or replace all ``VIEWS`` in the catalog. The warehouse must provide its tables as ``ViewText``."""
    map_concurrently(
        database.spark,
        lambda name: database.create_view(name, VIEWS[name](warehouse).sql),
        VIEWS,
    )


def publish_reports(sources: Warehouse, database: Database) -> None:
    """Write the source tables to a database and create all 21 reports on top of them.

    Views reflect a later ``Database.replace`` of a table; the two materialized views require ``refresh_reports``.
    """
    map_concurrently(
        database.spark,
        lambda table: database.replace(table, sources.table(table)),
        REPORT_SOURCES,
    )
    create_views(
        Warehouse(lambda table: ViewText.of_table(database.full_name(table))), database
    )
    refresh_reports(database)


def refresh_reports(database: Database) -> None:
    """Rebuild each materialized view's ``<name>_table`` from the source tables in the same database."""

    def rebuild_view(name: str) -> None:
        view = MATERIALIZED_VIEWS[name]
        view_df = view.rows(Warehouse(database.table))
        output_df = (
            with_key_row_count(view_df, find_duplicate_keys(view_df, view.key))
            if view.shows_key_rows
            else view_df
        )
        database.replace(f"{name}_table", output_df, view.description)

    map_concurrently(database.spark, rebuild_view, MATERIALIZED_VIEWS)


def describe_reports(database: Database) -> DataFrame:
    """Count each report's columns, rows and null values from a new session that shares only the catalog."""
    new_session = database.spark.newSession()
    report_kinds = dict.fromkeys(VIEWS, "view") | {
        f"{name}_table": "materialized" for name in MATERIALIZED_VIEWS
    }

    def profile_report(name: str) -> tuple:
        report = new_session.table(database.full_name(name))
        null_count_sql = " + ".join(
            f"count_if(`{column}` IS NULL)" for column in report.columns
        )
        counts = report.selectExpr("count(*)", null_count_sql).first()
        return (
            name,
            report_kinds[name],
            f"{database.name}.{name}",
            len(report.columns),
            *counts,
        )

    schema = "report_name string, kind string, catalog_name string, column_count int, row_count long, null_values long"
    return create_literal_df(
        database.spark,
        map_concurrently(new_session, profile_report, report_kinds),
        schema,
    )
