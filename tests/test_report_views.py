"""Tests for publishing reports as persistent catalog views and tables."""

from salesmart.queries import QUERIES
from salesmart.session import map_concurrently
from salesmart.sinks.catalog import Database
from tests.compare import assert_rows_equal


def test_new_session_reads_published_reports_and_sees_reloaded_data(spark, odd_dir):
    def assert_report_matches_query(entry):
        expected = QUERIES[entry.report_name](spark, odd_dir)
        published = spark.newSession().table(entry.catalog_name)
        rows = expected.collect()
        assert published.dtypes == expected.dtypes
        assert_rows_equal(published, rows)
        assert entry[3:] == (
            len(expected.columns),
            len(rows),
            sum(value is None for row in rows for value in row),
        )

    report_entries = QUERIES["publish_report_views"](spark, odd_dir).collect()
    assert (
        sorted(row.kind for row in report_entries)
        == ["materialized"] * 2 + ["view"] * 19
    )
    map_concurrently(spark, assert_report_matches_query, report_entries)

    database = Database.in_workspace(spark, "published")
    database.replace("job_candidates", database.table("job_candidates").limit(1))
    assert spark.newSession().table("published.candidate_profiles").count() == 1
