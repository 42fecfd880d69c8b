"""Test that sketches and fitted models stay within their stated error bounds on held-out data."""

import datetime
import math
from collections import defaultdict

import pandas as pd
import pytest

from salesmart.market.risk import assign_risk_clusters
from salesmart.queries import QUERIES
from salesmart.sales import forecast, propensity
from salesmart.sources.tables import get_table_path
from salesmart.warehouse.model import Warehouse
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.odd_tables import make_price_bars, make_source_df, write_tables

CUTOFF = datetime.date(2014, 4, 1)


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_market_percentile_rank_error_is_within_one_percent(spark, data_dir):
    statement = """SELECT last_day(trade_date), list_sort(list(coalesce(adj_close, 0))) FROM daily_prices
                   WHERE trade_date IS NOT NULL GROUP BY 1"""
    prices_by_month = dict(fetch_sql_rows(data_dir, statement))
    estimates = QUERIES["approx_market_price_percentiles"](spark, data_dir).collect()
    assert {row.last_day: row.price_rows for row in estimates} == {
        day: len(prices) for day, prices in prices_by_month.items()
    }
    for last_day, row_count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.95), quantiles):
            min_rank = max(1, math.floor((probability - 0.01) * row_count))
            max_rank = math.ceil((probability + 0.01) * row_count)
            assert (
                prices_by_month[last_day][min_rank - 1]
                <= estimate
                <= prices_by_month[last_day][max_rank - 1]
            )


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir):
    statement = """
        SELECT entry_name, year(orderdate + INTERVAL 6 MONTH) AS fiscalyear, count(*), count(DISTINCT customerid)
        FROM sales_order_header LEFT JOIN code_lists ON list_name = 'SalesTerritory' AND entry_id = territoryid
        WHERE orderdate IS NOT NULL GROUP BY entry_name, ROLLUP (fiscalyear)"""
    exact_counts = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, statement)}
    estimates = QUERIES["approx_customers_by_territory"](spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


@pytest.mark.parametrize("tables", ["large_dir", "sample_dir", "odd_dir"])
def test_risk_clusters_have_low_inertia_and_exact_features(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    prices_pdf = pd.read_parquet(get_table_path(data_dir, "daily_prices")).dropna(
        subset="trade_date"
    )
    for symbol, symbol_pdf in prices_pdf.groupby("symbol"):
        prices = symbol_pdf.groupby("trade_date").adj_close.max()
        returns = (prices / prices.shift() - 1)[(prices > 0) & (prices.shift() > 0)]
        if len(returns) >= 20:
            expected.append(
                (
                    symbol,
                    float(returns.std()),
                    math.log10(1 + symbol_pdf.volume.fillna(0).clip(lower=0).mean()),
                )
            )
    clusters_df = QUERIES["symbol_risk_clusters"](spark, data_dir)
    assert_rows_equal(clusters_df.drop("cluster_id"), expected)

    clusters_pdf = clusters_df.toPandas()
    scaled_features = clusters_pdf[["volatility", "liquidity"]].apply(
        lambda column: (column - column.mean()) / column.std()
    )
    centroids = scaled_features.groupby(clusters_pdf.cluster_id).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        sq_distances[clusters_pdf.index, clusters_pdf.cluster_id].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )
    assert (sq_distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.95


@pytest.mark.parametrize("symbols", [1, 2])
def test_fewer_symbols_than_clusters(spark, symbols):
    prices = [
        bar
        for n in range(symbols)
        for bar in make_price_bars(f"S{n}", [1.0, 2.0 + n] * 11)
    ]
    clusters_df = assign_risk_clusters(make_source_df(spark, "daily_prices", prices))
    assert {row.cluster_id for row in clusters_df.collect()} == set(range(symbols))


def test_every_individual_customer_with_orders_has_label_and_score(spark, data_dir):
    statement = """SELECT businessentityid, max(subtotal) >= 1000 FROM business_entities
                   JOIN sales_order_header USING (customerid)
                   WHERE entitykind = 'person' AND storeid IS NULL GROUP BY 1"""
    scores_df = QUERIES["large_order_buyer_model"](spark, data_dir)
    assert_rows_equal(
        scores_df.where("score BETWEEN 0 AND 1").drop("score"),
        fetch_sql_rows(data_dir, statement),
    )


def test_buyer_model_meets_auc_threshold_and_reports_held_out_auc(spark, large_dir):
    result = propensity.score_buyers(
        propensity.build_training_data(Warehouse.in_folder(spark, large_dir))
    )
    scores_pdf = result.scores.toPandas()
    n_pos = scores_pdf.large_buyer.sum()
    n_neg = (~scores_pdf.large_buyer).sum()
    auc = (
        scores_pdf.score.rank()[scores_pdf.large_buyer].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.75
    assert result.held_out_auc == pytest.approx(auc, abs=0.005)


def test_buyer_scores_are_out_of_sample(spark, tmp_path):
    # Each synthetic occupation is unique, so a model could only predict a customer's label by training on their row.
    survey_template = "<IndividualSurvey><Occupation>{}</Occupation></IndividualSurvey>"
    customers = [
        dict(businessentityid=n, customerid=n, demographics=survey_template.format(n))
        for n in range(300)
    ]
    orders = [
        dict(salesorderid=n, customerid=n, subtotal=n % 2 * 1000) for n in range(300)
    ]
    warehouse = Warehouse.in_folder(
        spark,
        write_tables(tmp_path, business_entities=customers, sales_order_header=orders),
    )
    assert (
        propensity.score_buyers(propensity.build_training_data(warehouse)).held_out_auc
        < 0.6
    )


def test_forecast_outperforms_two_year_mean_baseline(spark, large_dir):
    statement = """
        SELECT coalesce(entry_name, 'Unknown Category'), date_trunc('month', line.modifieddate)::DATE, sum(orderqty)
        FROM sales_order_detail line LEFT JOIN products USING (productid)
        LEFT JOIN code_lists ON list_name = 'ProductSubcategory' AND entry_id = productsubcategoryid GROUP BY ALL"""
    units_by_category = defaultdict(dict)
    for category, month, units in fetch_sql_rows(large_dir, statement):
        units_by_category[category][month] = units
    window_start = CUTOFF.replace(year=CUTOFF.year - 2)
    baseline = {
        name: sum(n for month, n in units.items() if window_start <= month < CUTOFF)
        / 24
        for name, units in units_by_category.items()
    }
    rows = QUERIES["category_demand_forecast"](spark, large_dir).collect()
    assert len(rows) == 3 * len(units_by_category)
    assert all(
        row.actual_units == units_by_category[row.category].get(row.month_start, 0)
        for row in rows
    )
    total_abs_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert total_abs_error < 0.5 * sum(
        abs(baseline[row.category] - row.actual_units) for row in rows
    )


def run_forecast(spark, source_dir, units_by_month_offset):
    order_lines = [
        dict(
            salesorderid=1,
            orderqty=units,
            modifieddate=(pd.Timestamp(CUTOFF) + pd.DateOffset(months=offset)).date(),
        )
        for offset, units in units_by_month_offset.items()
    ]
    warehouse = Warehouse.in_folder(
        spark, write_tables(source_dir, sales_order_detail=order_lines)
    )
    return [
        row.forecast_units
        for row in forecast.forecast_demand(warehouse, CUTOFF)
        .orderBy("month_start")
        .collect()
    ]


@pytest.mark.parametrize(
    "history, expected",
    [
        ({month: 300 + 10 * month for month in range(-24, 0)}, [300, 310, 320]),
        (
            {month: 90 if month % 12 == 1 else 30 for month in range(-24, 0)},
            [30, 90, 30],
        ),
        ({-2: 10, -1: 20}, [15, 15, 15]),
        ({-40: 5}, [0, 0, 0]),
        ({-24: 5, -1: -9}, [0, 0, 0]),
        ({}, []),
    ],
    ids=["trend", "season", "short", "dormant", "returns", "new"],
)
def test_forecast_uses_only_history_before_cutoff(spark, tmp_path, history, expected):
    assert run_forecast(
        spark, tmp_path, history | {0: 9999, 2: 1, 7: 5}
    ) == pytest.approx(expected)
