"""Employee reports: organization hierarchy, department assignments, headcount and pay rates."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.hierarchy import (
    ancestor_paths,
    node_path,
    parent_path,
    path_level,
)
from salesmart.operators.joins import lookup_join
from salesmart.operators.latest import deduplicate_by_max
from salesmart.operators.spreading import repartition_small_input
from salesmart.sinks.workspace import checkpoint
from salesmart.warehouse.directories import NAME_COLUMNS
from salesmart.warehouse.layouts import LAYOUTS
from salesmart.warehouse.model import Warehouse


def with_organization_path(employees: DataFrame) -> DataFrame:
    """Replace ``org`` with the decoded path ``organizationnode``, which is null if ``org`` is malformed."""
    decoded = repartition_small_input(employees, bytes_per_task=2**19).withColumn(
        "org", node_path("org")
    )
    return decoded.withColumnRenamed("org", "organizationnode")


def get_hierarchy_positions(employees: DataFrame) -> DataFrame:
    """Return each employee's organization path, level and parent node. Expects decoded paths."""
    return employees.select(
        "businessentityid",
        "organizationnode",
        path_level("organizationnode").alias("organizationlevel"),
        parent_path("organizationnode").alias("parentnode"),
    )


def build_org_chart(employees: DataFrame) -> DataFrame:
    """Return each employee's manager, management chain length, and direct and total report counts.

    Expects decoded paths. The manager is the employee in the nearest occupied ancestor position,
    with ties broken by the lowest ID. A path encodes all its ancestors, so a single join replaces
    recursion, and it runs per position rather than per employee.
    """
    employee_nodes = checkpoint(
        employees.selectExpr("businessentityid", "organizationnode AS node")
    ).filter("node IS NOT NULL")
    positions = employee_nodes.groupBy("node").agg(
        F.min("businessentityid").alias("head"), F.count("*").alias("holders")
    )
    ancestors = positions.select(
        "node", "holders", F.explode(ancestor_paths("node")).alias("ancestor")
    )
    manager_chains = checkpoint(
        lookup_join(
            ancestors,
            positions.selectExpr("node AS ancestor", "head"),
            ["ancestor"],
            "inner",
        )
        .groupBy("node", "holders")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(ancestor, head)), false).head AS managers"
            )
        )
    )
    report_counts = (
        manager_chains.selectExpr(
            "holders", "posexplode(managers) AS (distance, businessentityid)"
        )
        .groupBy("businessentityid")
        .agg(
            F.expr("sum(if(distance = 0, holders, 0)) AS direct"),
            F.sum("holders").alias("total"),
        )
    )
    return lookup_join(
        employee_nodes.join(report_counts, "businessentityid", "left"),
        manager_chains,
        ["node"],
    ).selectExpr(
        "businessentityid",
        "get(managers, 0) AS manager_id",
        "coalesce(array_size(managers), 0) AS chain_length",
        "coalesce(direct, 0) AS direct_reports",
        "coalesce(total, 0) AS total_reports",
    )


def _get_assignments_with_names(warehouse: Warehouse) -> DataFrame:
    names = warehouse.persons().select("businessentityid", *NAME_COLUMNS)
    return (
        warehouse.assignments()
        .join(warehouse.departments(), "departmentcode")
        .join(names, "businessentityid")
    )


def current_departments(warehouse: Warehouse) -> DataFrame:
    """Return the employee assignments that have no end date and match a known department."""
    return (
        _get_assignments_with_names(warehouse)
        .filter("enddate IS NULL")
        .select(
            "businessentityid",
            *NAME_COLUMNS,
            "jobtitle",
            "department",
            "groupname",
            "startdate",
        )
    )


def department_history(warehouse: Warehouse) -> DataFrame:
    """Return all employee assignments that match a known department and shift."""
    return (
        _get_assignments_with_names(warehouse)
        .join(warehouse.shifts(), "shiftcode")
        .select(
            "businessentityid",
            *NAME_COLUMNS,
            "shift",
            "department",
            "groupname",
            "startdate",
            "enddate",
        )
    )


def monthly_headcount(warehouse: Warehouse, as_of: datetime.date) -> DataFrame:
    """Return each department's headcount at every month end up to ``as_of``.

    Each assignment becomes a +1 and a -1 event rather than a row per month. Any overlap with the
    employee's earlier assignments in the same department is trimmed first to avoid double counting.
    """
    intervals = (
        warehouse.assignments()
        .join(warehouse.departments(), "departmentcode")
        .selectExpr(
            "businessentityid",
            "departmentcode",
            "department",
            "trunc(startdate, 'month') AS since",
            f"trunc(least(enddate, DATE '{as_of}') + 1, 'month') AS until",
        )
        .filter("since < until")
    )
    assignment_window = Window.partitionBy(
        "businessentityid", "departmentcode"
    ).orderBy("since", "until")
    covered_until = F.max("until").over(
        assignment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    month_window = Window.partitionBy("departmentcode").orderBy("month")
    return (
        intervals.withColumn("since", F.greatest("since", covered_until))
        .filter("since < until")
        .selectExpr(
            "departmentcode",
            "department",
            "stack(2, since, 1, until, -1) AS (month, movement)",
        )
        .groupBy("departmentcode", "department", "month")
        .agg(F.sum("movement").alias("movement"))
        .withColumns(
            {
                "headcount": F.sum("movement").over(month_window),
                "until": F.lead("month").over(month_window),
            }
        )
        .filter("headcount > 0")
        .withColumn(
            "month",
            F.expr("explode(sequence(month, add_months(until, -1), INTERVAL 1 MONTH))"),
        )
        .selectExpr(
            "departmentcode", "last_day(month) AS month_end", "department", "headcount"
        )
    )


def get_effective_pay_rates(
    employees: DataFrame, pay_history: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Return each employee's hourly rate at the end of ``as_of``, or nulls. Rate changes that fail validation are ignored."""
    is_valid = " AND ".join(
        f"({rule})" for rule in LAYOUTS["EmployeePayHistory"].rules.values()
    )
    valid_changes = pay_history.filter(
        f"ratechangedate < TIMESTAMP_NTZ '{as_of}' + INTERVAL 1 DAY AND {is_valid}"
    )
    latest_rates = deduplicate_by_max(
        valid_changes,
        ["businessentityid"],
        ["ratechangedate", "modifieddate", "rate", "payfrequency"],
    )
    return employees.select("businessentityid").join(
        latest_rates.drop("modifieddate"), "businessentityid", "left"
    )
