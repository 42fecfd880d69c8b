"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from salesmart.queries import QUERIES
from salesmart.sales import propensity
from salesmart.warehouse.model import Warehouse
from tests.compare import assert_rows_equal
from tests.odd_tables import write_tables


def test_quota_attainment_counts_each_order_once_in_its_period(spark, tmp_path):
    quotas = [
        ("2013-01-01", 100),
        ("2013-01-01", 200),
        ("2013-04-01", 50),
        ("2014-01-01", 0),
    ]
    orders = [
        (1, 1, "2013-01-01", 999),
        (1, 2, "2013-03-31 23:59:59", 150),
        (2, 1, "2013-04-01", 100),
    ]
    data_dir = write_tables(
        tmp_path,
        employees=[dict(businessentityid=7, salespersonflag=True, quotahistory=quotas)],
        sales_order_header=[
            dict(
                salesorderid=order_id,
                revisionnumber=revision,
                orderdate=order_date,
                subtotal=amount,
                salespersonid=7,
            )
            for order_id, revision, order_date, amount in [
                *orders,
                (3, 1, "2012-12-31", 5),
            ]
        ],
    )
    expected = [
        (7, datetime(2013, 1, 1), 200, 1, 150, 0.75),
        (7, datetime(2013, 4, 1), 50, 1, 100, 2.0),
        (7, datetime(2014, 1, 1), 0, 0, 0, None),
    ]
    assert_rows_equal(QUERIES["sales_quota_attainment"](spark, data_dir), expected)


def test_product_margin_uses_latest_effective_cost(spark, tmp_path):
    cost_history = [("2013-01-05", "2013-01-20", 3), ("2013-01-10", "2013-01-12", 4)]
    line_dates = ["2013-01-04", "2013-01-05", "2013-01-12 23:00:00", "2013-01-13"]
    data_dir = write_tables(
        tmp_path,
        products=[dict(productid=1, standardcost=7, costhistory=cost_history)],
        sales_order_detail=[
            dict(salesorderid=1, productid=1, orderqty=2, unitprice=10, modifieddate=d)
            for d in line_dates
        ],
    )
    cost = 2 * (7 + 3 + 4 + 3)
    assert_rows_equal(
        QUERIES["product_margin_by_month"](spark, data_dir),
        [(1, date(2013, 1, 1), 80, cost, 80 - cost, 1)],
    )


def test_reports_of_vacant_position_roll_up_to_nearest_manager(spark, tmp_path):
    # The nodes represent the hierarchy paths /, /1/, /1/2/ and /2/1/; position /2/ is vacant.
    employees = [
        dict(businessentityid=employee_id, org=node)
        for employee_id, node in enumerate([None, "58", "5B40", "6AC0"], 1)
    ]
    expected = [(1, None, 0, 2, 3), (2, 1, 1, 1, 1), (3, 2, 2, 0, 0), (4, 1, 1, 0, 0)]
    assert_rows_equal(
        QUERIES["org_chart_rollup"](spark, write_tables(tmp_path, employees=employees)),
        expected,
    )


def test_headcount_counts_employee_with_overlapping_assignments_once(spark, tmp_path):
    overlapping_assignments = [
        ("D", "S", "2014-04-30", None),
        ("D", "S", "2014-05-01", None),
    ]
    histories = [overlapping_assignments, [("D", "S", "2014-05-02", "2014-06-29")]]
    data_dir = write_tables(
        tmp_path,
        employees=[
            dict(businessentityid=employee_id, departmenthistory=history)
            for employee_id, history in enumerate(histories)
        ],
        code_lists=[
            dict(
                entry_id=1, list_name="Department", entry_code="D", entry_name="Design"
            )
        ],
    )
    expected = [
        ("D", date(2014, *month_end), "Design", headcount)
        for month_end, headcount in {(4, 30): 1, (5, 31): 2, (6, 30): 1}.items()
    ]
    assert_rows_equal(
        QUERIES["department_headcount_by_month"](spark, data_dir), expected
    )


def test_currency_conversion_rounds_exact_quotient_and_uses_no_fallback_rate(
    spark, tmp_path
):
    rates = {1: ("QQA", 2), 2: ("QQA", "0.0001"), 3: ("QQA", 0), 4: ("QQB", 2)}
    subtotals = {1: "-0.0001", 2: "999999999999999.9999", 3: 1, 4: 1, 5: 1, None: 3}
    data_dir = write_tables(
        tmp_path,
        currency_rates=[
            dict(currencyrateid=rate_id, fromcurrencycode=code, averagerate=rate)
            for rate_id, (code, rate) in rates.items()
        ],
        sales_order_header=[
            dict(salesorderid=rate_id or 0, currencyrateid=rate_id, subtotal=subtotal)
            for rate_id, subtotal in subtotals.items()
        ],
    )
    expected = [
        (0, "base", 3),
        (1, "converted", Decimal("-0.0001")),
        (2, "converted", 10**19 - 1),
    ]
    converted_df = QUERIES["order_totals_in_base_currency"](spark, data_dir)
    assert_rows_equal(
        converted_df.select("salesorderid", "rate_status", "subtotal_base"),
        expected + [(order_id, "no_rate", None) for order_id in (3, 4, 5)],
    )


def test_buyer_model_reads_untruncated_answers_and_saves_metrics(spark, tmp_path):
    survey = f"<IndividualSurvey><Occupation>{'x' * 40}</Occupation></IndividualSurvey>"
    data_dir = write_tables(
        tmp_path,
        business_entities=[
            dict(businessentityid=1, customerid=100, demographics=survey)
        ],
        sales_order_header=[dict(salesorderid=1)],
    )
    assert (
        propensity.build_training_data(Warehouse.in_folder(spark, data_dir))
        .first()
        .occupation
        == "x" * 40
    )
    QUERIES["large_order_buyer_model"](spark, data_dir)
    assert_rows_equal(spark.table("sales_models.buyer_model_quality"), [(3, None)])


def test_forecast_uses_sales_from_three_years_ago(spark, tmp_path):
    def forecast_total_units(first_year_units):
        months = [(2011 + month // 12, month % 12 + 1) for month in range(3, 39)]
        order_lines = [
            dict(
                salesorderid=1,
                orderqty=first_year_units if year == 2011 else 100,
                modifieddate=date(year, month, 1),
            )
            for year, month in months
        ]
        data_dir = write_tables(
            tmp_path / str(first_year_units), sales_order_detail=order_lines
        )
        return sum(
            row.forecast_units
            for row in QUERIES["category_demand_forecast"](spark, data_dir).collect()
        )

    assert forecast_total_units(100) == 300 != round(forecast_total_units(50))
