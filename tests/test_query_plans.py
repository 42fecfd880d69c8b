"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from salesmart.queries import QUERIES


def get_query_plan(spark, data_dir, name):
    explain = spark._jvm.PythonSQLUtils.explainString
    return explain(QUERIES[name](spark, data_dir)._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "name",
    [
        "largest_price_moves",
        "etf_price_matrix",
        "symbol_market_beta",
        "sales_quota_attainment",
        "product_margin_by_month",
        "department_headcount_by_month",
        "foreign_key_orphans",
        "extract_key_checks",
        "product_model_instructions",
        "category_demand_forecast",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas",
        get_query_plan(spark, sample_dir, name),
    )


def test_price_reports_prune_unused_columns(spark, sample_dir):
    plan = get_query_plan(spark, sample_dir, "longest_idle_streak")
    assert "ReadSchema: struct<symbol:string,trade_date:date,volume:bigint>" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


@pytest.mark.parametrize(
    "name",
    ["person_demographics", "candidate_employment", "product_model_instructions"],
)
def test_each_xml_document_is_parsed_once(spark, sample_dir, name):
    assert get_query_plan(spark, sample_dir, name).count("from_xml(") == 1


@pytest.mark.parametrize(
    "name", ["top_traded_months", "monthly_price_volatility", "trading_streak_score"]
)
def test_price_bars_are_aggregated_before_first_shuffle(spark, sample_dir, name):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(spark, sample_dir, name), re.MULTILINE
    )
    pre_shuffle_ops = operators[: operators.index("Exchange")]
    assert pre_shuffle_ops[-1] == "HashAggregate" and set(pre_shuffle_ops[:-1]) <= {
        "Scan",
        "Filter",
        "Project",
    }
