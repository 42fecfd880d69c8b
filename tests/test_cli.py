"""Test that CLI commands run their jobs and report the results."""

from salesmart.cli import main
from salesmart.queries import QUERIES


def test_list_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_query_prints_results_or_writes_parquet(spark, odd_dir, tmp_path, capsys):
    assert main(["query", odd_dir, "unsold_products"]) == 0
    assert "Unknown Category" in capsys.readouterr().out
    assert (
        main(
            ["query", odd_dir, "unsold_products", "--output", str(tmp_path / "result")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1


def test_sales_exits_nonzero_when_column_tests_fail(
    spark, odd_dir, empty_dir, tmp_path
):
    assert main(["sales", str(tmp_path), "--data", odd_dir]) == 1
    assert main(["sales", str(tmp_path), "--data", empty_dir]) == 0


def test_backfill_prints_processed_months(spark, odd_dir, tmp_path, capsys):
    assert (
        main(["backfill", str(tmp_path), "2012-12-01", "2013-01-01", "--data", odd_dir])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "2012-12-01" in stdout and "2013-01-01" not in stdout


def test_stream_resumes_from_checkpoint(spark, odd_dir, tmp_path, capsys):
    for _ in range(2):
        assert (
            main(["stream", odd_dir, "stream_latest_price_change", str(tmp_path)]) == 0
        )
        assert "NA|" in capsys.readouterr().out
    assert len(list((tmp_path / "progress/commits").glob("[0-9]"))) == 1


def test_merge_rerun_inserts_no_rows(spark, odd_dir, tmp_path, capsys):
    for expect_inserts in (True, False):
        assert main(["merge", odd_dir, str(tmp_path)]) == 0
        assert ("inserted" in capsys.readouterr().out) == expect_inserts


def test_export_writes_to_market_job_input_paths(spark, odd_dir, tmp_path):
    assert main(["export", odd_dir, str(tmp_path)]) == 0
    metadata_dir = tmp_path / "meta"
    prices_dir = tmp_path / "hist"
    assert list(metadata_dir.glob("*.csv")) and (prices_dir / "NA.csv").exists()
