"""Loading and installing the warehouse from extract files. All their contents are made up for the tests."""

import datetime

import pytest

from salesmart.cli import main
from salesmart.functions import cells
from salesmart.plans import sales_job, warehouse_job
from salesmart.sinks.catalog import Database
from salesmart.warehouse import extracts, views
from salesmart.warehouse.layouts import (
    ALIAS_SCHEMAS,
    ENCODINGS,
    LAYOUTS,
    SCHEMA_OF,
    get_declared_keys,
)
from salesmart.warehouse.model import InstalledWarehouse, Warehouse
from tests.catalogs import unregister_tables
from tests.compare import assert_rows_equal
from tests.odd_tables import DEFAULT_TIMESTAMP, UUID, make_source_df, make_landing_rows

LOAD_TIME = datetime.datetime(2014, 7, 1)

_DEFAULTS_BY_TYPE = {
    cells.DATE: "1996-07-01",
    cells.TIMESTAMP: DEFAULT_TIMESTAMP,
    cells.TIME_OF_DAY: "07:00:00.0",
    cells.UUID: UUID,
}
_DEFAULTS_BY_TYPE |= {
    cells.HIERARCHY_ID: "5B40",
    cells.TEXT: "é",
    cells.PADDED_TEXT: "M",
}
_DEFAULTS_BY_COLUMN = {
    "persontype": "em",
    "transactiontype": "w",
    "rate": "7",
    "enddate": "",
    "productassemblyid": "",
    "storeid": "",
    "bomlevel": "0",
    "demographics": '"<StoreSurvey xmlns=""urn:s""><Brands>2</Brands></StoreSurvey>"',
    "resume": "<Resume><Skills>é</Skills><Employment/><Education/></Resume>",
    "instructions": "<root><Location><step>Cut</step></Location></root>",
}


def make_valid_line(layout):
    """Build a valid extract line for the layout. Every ID is 1 so that all foreign keys resolve."""
    values = {
        name: _DEFAULTS_BY_COLUMN.get(name, _DEFAULTS_BY_TYPE.get(field.cell, "1"))
        for name, field in layout.fields.items()
    }
    return "\t".join(
        value or (DEFAULT_TIMESTAMP if layout.fields[name].required else "")
        for name, value in values.items()
    )


def write_extract(extract_dir, name, *lines):
    extract_dir.mkdir(exist_ok=True)
    (extract_dir / f"{name}.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode(ENCODINGS[name])
    )


def test_layouts_are_complete_and_consistent():
    keys = get_declared_keys(LAYOUTS)
    assert (
        len(LAYOUTS)
        == len({(SCHEMA_OF[name], layout.alias) for name, layout in LAYOUTS.items()})
        == 68
    )
    assert sum(key.parent is not None for key in keys) == 90
    assert sum(len(layout.rules) for layout in LAYOUTS.values()) == 88
    for key in keys:
        assert set(key.columns) <= set(LAYOUTS[key.table].stored_columns)
        assert key.parent is None or len(key.columns) == len(key.parent.columns)


@pytest.fixture(scope="class")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("installation")


@pytest.fixture(scope="class")
def report(spark, folder):
    for name, layout in LAYOUTS.items():
        if name != "ScrapReason":
            write_extract(folder / "extracts", name, make_valid_line(layout))
    write_extract(
        folder / "extracts",
        "Illustration",
        *[make_valid_line(LAYOUTS["Illustration"])] * 2,
        "",
        "cut off",
    )
    lines_df = warehouse_job.read_extracts(spark, str(folder / "extracts"))
    return warehouse_job.install(lines_df, str(folder / "tables"), LOAD_TIME)


@pytest.mark.usefixtures("report")
class TestInstallation:
    def test_reports_row_counts_for_every_table(self, report):
        expected = dict.fromkeys(LAYOUTS, (1, 0, 0, 1, 0, 0))
        expected |= {"ScrapReason": (0,) * 6, "Illustration": (3, 1, 0, 2, 2, 0)}
        assert_rows_equal(
            report, [(name, *counts) for name, counts in expected.items()]
        )

    def test_checks_primary_foreign_and_unique_keys(self, spark):
        constraint_counts_df = (
            spark.table("reports.key_checks").groupBy("constraint_kind").count()
        )
        assert_rows_equal(
            constraint_counts_df,
            [("primary_key", 68), ("foreign_key", 90), ("unique", 1)],
        )

    def test_skips_key_checks_for_missing_extract(self, spark):
        unchecked_df = spark.table("reports.key_checks").filter(
            "status = 'not_checked'"
        )
        expected = [
            ("ScrapReason", None, 0, None),
            ("WorkOrder", "ScrapReason", 1, None),
        ]
        assert_rows_equal(
            unchecked_df.select(
                "table_name", "parent_table", "rows_checked", "violating_rows"
            ),
            expected,
        )

    def test_quarantine_records_source_file_and_line_number(self, spark):
        expected = [("Illustration", "Illustration.csv", 4, "field_count", "cut off")]
        assert_rows_equal(spark.table("production.illustration_quarantine"), expected)

    def test_decodes_hierarchy_ids_and_drops_computed_columns(self, spark):
        employee = spark.table("humanresources.employee").first().asDict()
        assert (employee["organizationnode"], employee["rowguid"]) == (
            "/1/2/",
            UUID.lower(),
        )
        assert "organizationlevel" not in employee
        assert spark.table("person.address").first().city == "é"

    def test_every_table_has_column_comments_and_alias(self, spark):
        for name, layout in LAYOUTS.items():
            table, alias = (
                f"{SCHEMA_OF[name]}.{layout.table}",
                f"{ALIAS_SCHEMAS[SCHEMA_OF[name]]}.{layout.alias}",
            )
            assert all(field.metadata["comment"] for field in spark.table(table).schema)
            assert (
                spark.table(alias).columns
                == ["id"] * bool(layout.alias_id) + layout.stored_columns
            )

    def test_views_in_new_session_match_source_view_schemas(self, spark, empty_dir):
        new_session = spark.newSession()
        for name, view in views.VIEWS.items():
            assert (
                new_session.table(f"reports.{name}").dtypes
                == view(Warehouse.in_folder(spark, empty_dir)).dtypes
            )
            assert new_session.table(f"reports.{name}").count() == 1, name
        assert [
            spark.table(f"reports.{name}").count() for name in views.MATERIALIZED_VIEWS
        ] == [1, 1]

    def test_sales_models_build_from_installed_warehouse(self, spark, tmp_path):
        summary_df = sales_job.build_models(
            InstalledWarehouse(spark.table),
            Database(spark, "installed_models", tmp_path),
        )
        assert [(row.row_count, row.total_amount) for row in summary_df.collect()] == [
            (1, 1)
        ] * 5

    def test_sql_command_reregisters_tables_missing_from_catalog(
        self, spark, folder, capsys
    ):
        unregister_tables(spark, "person", "pe", "production", "reports")
        table_names = (
            "pe.a",
            "production.scrapreason",
            "production.illustration_quarantine",
            "reports.key_checks",
        )
        count_subqueries = ", ".join(
            f"(SELECT count(*) FROM {name})"
            for name in (*table_names, "reports.store_addresses")
        )
        assert (
            main(
                [
                    "sql",
                    str(folder / "tables"),
                    f"SELECT array({count_subqueries}) AS counts",
                ]
            )
            == 0
        )
        assert "[1, 0, 1, 159, 1]" in capsys.readouterr().out


def test_attach_raises_when_warehouse_is_not_installed(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse_job.attach(spark, str(tmp_path))


def test_resumed_load_reprocesses_only_incomplete_and_changed_extracts(
    spark, tmp_path, monkeypatch
):
    extract_names = ("Address", "WorkOrder", "Document")
    landing_rows = [
        row
        for name in extract_names[:2]
        for row in make_landing_rows(name, make_valid_line(LAYOUTS[name]), "x")
    ]
    lines_df = make_source_df(spark, "landing_lines", landing_rows)
    original_load_extract = extracts.load_extract
    attempts = []

    def fail_once_after_write(df, name, *args):
        original_load_extract(df, name, *args)
        attempts.append(name)
        if name == "WorkOrder" and attempts.count(name) == 1:
            raise OSError("made-up outage")

    monkeypatch.setattr(extracts, "load_extract", fail_once_after_write)
    with pytest.raises(ExceptionGroup):
        warehouse_job.load_extracts(lines_df, str(tmp_path), extract_names)
    unregister_tables(spark, "person", "production")
    lines_df = make_source_df(
        spark,
        "landing_lines",
        landing_rows + make_landing_rows("Document", "sent after the stop"),
    )
    load_counts_df = warehouse_job.load_extracts(lines_df, str(tmp_path), extract_names)
    assert sorted(attempts) == ["Address", "Document", "WorkOrder", "WorkOrder"]
    assert_rows_equal(
        load_counts_df,
        [("Address", 2, 1, 0, 1), ("WorkOrder", 2, 1, 0, 1), ("Document", 1, 1, 0, 0)],
    )


def test_generated_defaults_are_deterministic_with_unique_guids(spark):
    lines_df = make_source_df(
        spark,
        "landing_lines",
        make_landing_rows("BusinessEntity", (1, "", ""), (1, "", "")),
    )
    first_run, second_run = (
        extracts.parse_and_validate_lines(
            lines_df, "BusinessEntity", LOAD_TIME, True
        ).collect()
        for _ in range(2)
    )
    assert first_run == second_run and first_run[0].rowguid != first_run[1].rowguid
    assert {(row.reason, row.defaults_used, row.modifieddate) for row in first_run} == {
        (None, 2, LOAD_TIME)
    }


def test_rejects_oversized_review_once_and_accepts_max_length_review(spark):
    def make_review_lines(review_id, num_newlines, filler):
        return [
            (review_id, 1, "Ann", DEFAULT_TIMESTAMP, "a@b.example", 5, ""),
            *[filler] * (num_newlines - 1),
            ("", DEFAULT_TIMESTAMP),
        ]

    lines = [
        *make_review_lines(1, 3850, ""),
        *[""] * 9000,
        *make_review_lines(2, 9000, "x"),
        *make_review_lines(3, 1, ""),
        *[""] * 5000,
        "stray",
    ]
    validated_df = extracts.parse_and_validate_lines(
        make_source_df(
            spark, "landing_lines", make_landing_rows("ProductReview", *lines)
        ),
        "ProductReview",
    )
    assert_rows_equal(
        validated_df.filter("reason IS NULL").select("productreviewid", "comments"),
        [(1, "\n" * 3850)],
    )
    rejected_texts = [
        row.line_text for row in validated_df.filter("reason IS NOT NULL").collect()
    ]
    assert sum(text.split("\n").count("x") for text in rejected_texts) == 8999
    assert max(text.count("\n") for text in rejected_texts) < 4000
    assert_rows_equal(
        validated_df.filter("reason != 'continued'").select("line_no"),
        [(12_852,), (21_853,)],
    )
