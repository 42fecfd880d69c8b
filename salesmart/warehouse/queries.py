"""Entry points for the warehouse's loads, checks and views. Each takes a session and a source data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.spreading import repartition_small_input
from salesmart.plans import warehouse_job
from salesmart.sinks.catalog import Database, register_sources
from salesmart.sinks.workspace import get_named_folder
from salesmart.sources.tables import read_table
from salesmart.warehouse import (
    aliases,
    audits,
    consistency,
    extracts,
    purchasing,
    staff,
    views,
    xml_views,
)
from salesmart.warehouse.model import Warehouse

# The end of fiscal year 2014 and the time of the load that followed it.
CLOSING_DATE = datetime.date(2014, 6, 30)
LOAD_TIME = datetime.datetime(2014, 7, 1)
LOAD_DATE = LOAD_TIME.date()


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "landing_lines"), bytes_per_task=2**22
    )


def _read_all_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines").union(
        read_table(spark, data_dir, "warehouse_lines")
    )


def _get_installation_root(spark: SparkSession) -> str:
    return get_named_folder(spark, "installation")


def _get_database(spark: SparkSession) -> Database:
    return Database.in_workspace(spark, "warehouse")


def _load_extract(spark: SparkSession, data_dir: str, extract: str) -> DataFrame:
    return extracts.load_extract(_lines(spark, data_dir), extract, _get_database(spark))


def _publish_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return views.register_view(Warehouse.in_folder(spark, data_dir), name)


def warehouse_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all 68 tables from their extracts, validate their keys, publish the views, and report on each table."""
    return warehouse_job.install(
        _read_all_extracts(spark, data_dir), _get_installation_root(spark), LOAD_TIME
    )


def load_quoted_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 58 quoted extracts and reconcile their record counts."""
    lines = read_table(spark, data_dir, "warehouse_lines")
    return warehouse_job.load_and_reconcile(
        lines, _get_installation_root(spark), load_time=LOAD_TIME
    )


def installed_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tables and save their primary and foreign key check results. ``documentnode`` is reported as ``doc``."""
    check_results = warehouse_job.load_and_check_keys(
        _read_all_extracts(spark, data_dir), _get_installation_root(spark), LOAD_TIME
    )
    source_key_columns = F.expr("replace(key_columns, 'documentnode', 'doc')")
    return check_results.filter("constraint_kind != 'unique'").withColumn(
        "key_columns", source_key_columns
    )


def publish_consistent_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a copy of the warehouse that satisfies all key constraints, and count the excluded rows."""
    database = Database.in_workspace(spark, "consistent")
    return consistency.publish_consistent_copy(
        _read_all_extracts(spark, data_dir), database, LOAD_TIME
    )


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 21 reports as permanent catalog objects, and profile them from a separate session."""
    database = Database.in_workspace(spark, "published")
    views.publish_reports(Warehouse.in_folder(spark, data_dir), database)
    return views.describe_reports(database)


def employee_pay_in_force(
    spark: SparkSession, data_dir: str, as_of: datetime.date = LOAD_DATE
) -> DataFrame:
    """Return each employee's effective hourly rate on ``as_of``."""
    employees, pay_history = (
        read_table(spark, data_dir, table)
        for table in ("employees", "employee_pay_history")
    )
    return staff.get_effective_pay_rates(employees, pay_history, as_of)


def product_reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-stock products to make or buy, each with its cheapest active vendor."""
    return purchasing.find_products_to_reorder(
        read_table(spark, data_dir, "warehouse_lines")
    )


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every rejected extract line with its source and rejection reason."""
    rejected = extracts.get_rejected_records(
        read_table(spark, data_dir, "landing_lines")
    )
    return _get_database(spark).replace(
        "extract_quarantine", rejected, "Extract lines that await repair."
    )


def load_purchase_orders_with_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime.datetime = LOAD_TIME
) -> DataFrame:
    """Load purchase order headers, filling empty fields with their defaults."""
    return purchasing.load_orders_with_defaults(
        _lines(spark, data_dir), _get_database(spark), load_time
    )


def load_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product reviews, whose comments can span multiple lines."""
    return _load_extract(spark, data_dir, "ProductReview")


def employee_org_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the employees with decoded organization paths and return their hierarchy positions."""
    decoded = staff.with_organization_path(read_table(spark, data_dir, "employees"))
    return staff.get_hierarchy_positions(
        _get_database(spark).replace(
            "employees", decoded, "Employees with their tree path."
        )
    )


def org_chart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's manager, management chain length, and direct and total report counts."""
    return staff.build_org_chart(
        staff.with_organization_path(read_table(spark, data_dir, "employees"))
    )


def department_headcount_by_month(
    spark: SparkSession, data_dir: str, as_of: datetime.date = CLOSING_DATE
) -> DataFrame:
    """Return each department's headcount at every month end."""
    return staff.monthly_headcount(Warehouse.in_folder(spark, data_dir), as_of)


def vendor_receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's purchase value, stocked quantity and rejection rate."""
    lines = _lines(spark, data_dir)
    headers = extracts.valid_rows(lines, "PurchaseOrderHeader")
    return purchasing.summarize_vendor_receipts(
        headers, extracts.valid_rows(lines, "PurchaseOrderDetail")
    )


def warehouse_alias_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source tables' short alias views and describe them."""
    sources = register_sources(spark, data_dir, aliases.SOURCE_ALIASES)
    return aliases.describe_aliases(spark, aliases.publish_source_aliases(sources))


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order headers and lines that violate row-level validation rules."""
    return audits.find_order_rule_violations(Warehouse.in_folder(spark, data_dir))


def staff_rule_violations(
    spark: SparkSession, data_dir: str, as_of: datetime.date = LOAD_DATE
) -> DataFrame:
    """Return the employees whose personnel, department or sales data violates a validation rule."""
    return audits.find_staff_rule_violations(
        read_table(spark, data_dir, "employees"), as_of
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order keys, distinguishing exact duplicates from conflicting rows."""
    return audits.find_duplicate_order_keys(Warehouse.in_folder(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key references that have no matching parent row."""
    return audits.find_orphaned_references(Warehouse.in_folder(spark, data_dir))


def master_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality rule violations for products and business entities."""
    return audits.check_master_data_quality(Warehouse.in_folder(spark, data_dir))


def extract_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary and foreign key violations in the delivered extracts."""
    return audits.extract_key_checks(read_table(spark, data_dir, "landing_lines")).drop(
        "declaration"
    )


def computed_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing or incorrect computed column values in the delivered extracts."""
    return audits.audit_computed_columns(_lines(spark, data_dir))


def malformed_xml_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and report malformed XML values."""
    malformed = xml_views.find_malformed_documents(Warehouse.in_folder(spark, data_dir))
    return (
        _get_database(spark)
        .replace("xml_quarantine", malformed, "XML values that are not well-formed.")
        .drop("document")
    )


def state_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized view of states with their countries."""
    return views.refresh(
        Warehouse.in_folder(spark, data_dir), "state_country", _get_database(spark)
    ).drop("key_rows")


def product_descriptions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized view of products with their descriptions in every language."""
    return views.refresh(
        Warehouse.in_folder(spark, data_dir),
        "product_descriptions",
        _get_database(spark),
    )


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of employees with their job and contact data."""
    return _publish_view(spark, data_dir, "employee_directory")


def employee_current_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each employee's current department."""
    return _publish_view(spark, data_dir, "employee_current_department")


def employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of all department and shift assignments."""
    return _publish_view(spark, data_dir, "employee_department_history")


def individual_customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of individual customers with their contact data."""
    return _publish_view(spark, data_dir, "individual_customer_directory")


def sales_person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of salespeople with their contact data, territory and sales figures."""
    return _publish_view(spark, data_dir, "sales_person_directory")


def store_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each store's contacts."""
    return _publish_view(spark, data_dir, "store_contacts")


def store_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each store's addresses."""
    return _publish_view(spark, data_dir, "store_addresses")


def vendor_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each vendor's contacts."""
    return _publish_view(spark, data_dir, "vendor_contacts")


def vendor_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each vendor's addresses."""
    return _publish_view(spark, data_dir, "vendor_addresses")


def person_contact_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each person's additional phone, home address and email."""
    return _publish_view(spark, data_dir, "person_contact_info")


def person_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each person's survey answers as typed columns."""
    return _publish_view(spark, data_dir, "person_demographics")


def store_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each store's survey answers as typed columns."""
    return _publish_view(spark, data_dir, "store_demographics")


def candidate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each candidate's name, skills, address and contact data."""
    return _publish_view(spark, data_dir, "candidate_profiles")


def candidate_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each candidate's employment history."""
    return _publish_view(spark, data_dir, "candidate_employment")


def candidate_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each candidate's education history."""
    return _publish_view(spark, data_dir, "candidate_education")


def product_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each product model's catalog entry."""
    return _publish_view(spark, data_dir, "product_model_catalog")


def product_model_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each product model's manufacturing steps."""
    return _publish_view(spark, data_dir, "product_model_instructions")


def sales_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each salesperson's order subtotals per fiscal year."""
    return _publish_view(spark, data_dir, "sales_by_fiscal_year")


def sales_fiscal_year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each salesperson's order subtotals, pivoted by fiscal year."""
    return _publish_view(spark, data_dir, "sales_fiscal_year_crosstab")
