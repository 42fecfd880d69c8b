"""Entry points for the sales models and reports. Each takes a Spark session and a source data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.keys import with_key_row_count
from salesmart.operators.quality import (
    profile_columns,
    prepend_literal_columns,
    union_by_name,
)
from salesmart.plans import sales_job
from salesmart.sales import (
    customers,
    forecast,
    models,
    orders,
    propensity,
    revenue,
    sellers,
)
from salesmart.session import map_concurrently
from salesmart.sinks.catalog import Database, register_sources
from salesmart.sinks.workspace import new_scratch_folder
from salesmart.sources.tables import create_literal_df, read_table
from salesmart.warehouse.model import Warehouse

BASE_CURRENCY = "QQA"
# The last quarter of fiscal year 2014 is held out.
FORECAST_CUTOFF = datetime.date(2014, 4, 1)


def _get_database(spark: SparkSession) -> Database:
    return Database.in_workspace(spark, sales_job.SCHEMA)


def _staged(
    spark: SparkSession, data_dir: str, model: models.StagingModel
) -> DataFrame:
    database = _get_database(spark)
    staged_df = model.build(Warehouse.in_folder(spark, data_dir), database)
    return with_key_row_count(staged_df, model.check_key(database))


def _build_summary(
    spark: SparkSession, data_dir: str, model: models.Summary
) -> DataFrame:
    return model.build_from_source(
        Warehouse.in_folder(spark, data_dir), _get_database(spark)
    )


def sales_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five sales tables from the catalog's source tables and return a build summary."""
    sources = register_sources(spark, data_dir, sales_job.SOURCE_TABLES)
    return sales_job.build_models(
        Warehouse(sources.table), _get_database(spark), resume=False
    )


def stage_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order headers and return them with the row count for each key."""
    return _staged(spark, data_dir, models.ORDER_HEADER_STAGING)


def stage_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order lines and return them with the row count for each key."""
    return _staged(spark, data_dir, models.ORDER_DETAIL_STAGING)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue and units per subcategory and return them sorted by revenue descending."""
    return _build_summary(spark, data_dir, models.CATEGORY_SUMMARY).orderBy(
        F.desc("total_revenue"), "category"
    )


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue and units per month and return them sorted by year and revenue, both descending."""
    return _build_summary(spark, data_dir, models.MONTHLY_SUMMARY).orderBy(
        F.desc("year"), F.desc("total_revenue"), "month"
    )


def amount_due_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write amounts due per territory and month and return them sorted by year descending, then amount ascending."""
    order_by = [
        F.desc("year"),
        F.asc_nulls_last("total_due"),
        "territory_name",
        "month",
    ]
    return _build_summary(spark, data_dir, models.TERRITORY_SUMMARY).orderBy(order_by)


def sales_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging models' column tests against their source data."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return models.ColumnTests(lambda model: model.source(warehouse)).results


def sales_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the closed months, load and then reload the open month, and reconcile by month."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output_dir = new_scratch_folder(spark, "backfill")
    months = sales_job.list_order_months(warehouse) or [
        datetime.date.today().replace(day=1)
    ]
    open_month = (months[-1], (months[-1] + datetime.timedelta(days=31)).replace(day=1))
    for start_date, end_date in [(months[0], months[-1]), open_month, open_month]:
        sales_job.backfill(warehouse, output_dir, start_date, end_date)
    return sales_job.summarize_backfill_by_month(spark, output_dir)


def refresh_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headers with totals recomputed from their lines and return the old and new amounts."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    refreshed_df = orders.with_recomputed_totals(
        warehouse.order_headers(), warehouse.order_lines()
    )
    stored_df = _get_database(spark).replace(
        "salesorderheader_refreshed", refreshed_df, "Orders with recomputed totals."
    )
    return stored_df.selectExpr(
        "salesorderid",
        "revisionnumber",
        "salesordernumber",
        "customer_account",
        "line_count",
        "old_subtotal",
        "subtotal AS new_subtotal",
        "totaldue AS new_totaldue",
    )


def order_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order tables with their descriptions and profile each stored column."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    database = _get_database(spark)
    staging_models = {
        "sales_order_header": models.ORDER_HEADER_STAGING,
        "sales_order_detail": models.ORDER_DETAIL_STAGING,
    }

    def stage_and_profile(source: str) -> DataFrame:
        return prepend_literal_columns(
            profile_columns(
                staging_models[source].store(warehouse.table(source), database)
            ),
            table_name=source,
        )

    return union_by_name(map_concurrently(spark, stage_and_profile, staging_models))


def category_revenue_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by top-level category and fiscal year."""
    return revenue.compute_category_shares(Warehouse.in_folder(spark, data_dir))


def product_margin_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly revenue, cost and margin."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return revenue.compute_monthly_margins(
        warehouse.order_lines(), warehouse.products()
    )


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished goods that have never been ordered."""
    return revenue.unsold_products(Warehouse.in_folder(spark, data_dir))


def sales_quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and quota attainment per salesperson and quota period."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return sellers.compute_quota_attainment(
        warehouse.table("employees"), warehouse.order_headers()
    )


def order_totals_in_base_currency(
    spark: SparkSession, data_dir: str, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return each order's totals converted to the base currency."""
    headers, rates = (
        read_table(spark, data_dir, table)
        for table in ("sales_order_header", "currency_rates")
    )
    return orders.convert_totals_to_base_currency(headers, rates, base_currency)


def revenue_by_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from individual customers by income band and occupation."""
    return customers.aggregate_revenue_by_profile(Warehouse.in_folder(spark, data_dir))


def approx_customers_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per territory, by fiscal year and overall."""
    return customers.estimate_distinct_customers(Warehouse.in_folder(spark, data_dir))


def large_order_buyer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each individual customer's out-of-fold large-order propensity score and write the model's AUC."""
    result = propensity.score_buyers(
        propensity.build_training_data(Warehouse.in_folder(spark, data_dir))
    )
    metrics_df = create_literal_df(
        spark,
        [(propensity.NUM_FOLDS, result.held_out_auc)],
        "folds int, held_out_auc double",
    )
    _get_database(spark).replace(
        "buyer_model_quality",
        metrics_df,
        "The area under the ROC curve on held-out customers.",
    )
    return result.scores


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual units per subcategory for the quarter starting at ``cutoff``."""
    return forecast.forecast_demand(Warehouse.in_folder(spark, data_dir), cutoff)
