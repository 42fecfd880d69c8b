"""Loading, exporting and merging market files. Symbols and damaged lines are made up for the tests."""

import csv
import datetime

import pytest

from salesmart.market import export, formats, funds, history, monthly, symbols
from salesmart.plans import market_job
from salesmart.sinks.catalog import Database
from salesmart.sources.tables import create_literal_df, read_table
from tests.compare import assert_rows_equal
from tests.odd_tables import (
    PRICE_HEADER,
    SYMBOL_HEADER,
    make_price_bars,
    make_source_df,
    make_landing_rows,
)


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())


def january_date(day):
    return datetime.date(2024, 1, day)


@pytest.fixture
def raw(tmp_path):
    volumes = [5, 0, 0, 7, 8, 0, 3, 2]
    for symbol, slope in (("UP-B", 1), ("NA", 2)):
        price_lines = (
            f"{january_date(n)},,,,,{n * slope},{volume}"
            for n, volume in enumerate(volumes, start=1)
        )
        write_file(tmp_path / f"raw/hist/{symbol}.csv", PRICE_HEADER, *price_lines)
    write_file(
        tmp_path / "raw/meta/0.csv",
        SYMBOL_HEADER,
        'UP-B,"Up, ""B""",N, ,Y,100.0,N,,UP-B',
        "NA,,Z,,Y",
    )
    write_file(
        tmp_path / "raw/definitions/definitions.json",
        '{"Listing_Exchange":',
        '{"N": "Big board"}}',
    )
    return str(tmp_path / "raw")


def test_job_writes_eight_reports_and_skips_completed_steps_on_restart(
    spark, raw, tmp_path, monkeypatch
):
    def failing_step(*args):
        raise OSError("made-up outage")

    processed_dir = str(tmp_path / "processed")
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setitem(market_job.LOAD_STEPS, "load_symbols", failing_step)
        market_job.run_market_job(spark, raw, processed_dir)
    assert not (tmp_path / "processed/reports").exists()

    monkeypatch.setitem(market_job.LOAD_STEPS, "load_prices", failing_step)
    data = market_job.run_market_job(spark, raw, processed_dir)
    assert len(list((tmp_path / "processed/reports").iterdir())) == 8
    assert_rows_equal(
        data.report("listing_exchange"),
        [("Y", "N", 1, "Big board"), ("Y", "Z", 1, "Unspecified")],
    )
    assert_rows_equal(
        data.report("streaks"),
        [("NA", 3, january_date(8)), ("UP-B", 3, january_date(8))],
    )
    assert_rows_equal(
        data.report("fund_correlations"), [("NA", "UP-B", 1.0), ("UP-B", "NA", 1.0)]
    )
    assert_rows_equal(
        data.report("percentiles").select("symbol", "actual_percentile_95"),
        [("NA", 15.3), ("UP-B", 7.65)],
    )

    with pytest.raises(ExceptionGroup):
        market_job.run_market_job(spark, raw, processed_dir)


def test_restart_reloads_changed_input_files(spark, raw, tmp_path, monkeypatch):
    monkeypatch.setattr(
        market_job, "REPORTS", {"streaks": market_job.REPORTS["streaks"]}
    )
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setitem(market_job.REPORTS, "failing", None)
        market_job.run_market_job(spark, raw, str(tmp_path / "processed"))
    write_file(
        tmp_path / "raw/hist/NEW.csv",
        PRICE_HEADER,
        "2024-01-01,,,,,1,1",
        "2024-01-02,,,,,1,1",
    )
    data = market_job.run_market_job(spark, raw, str(tmp_path / "processed"))
    assert [row.symbol for row in data.report("streaks").collect()] == [
        "NEW",
        "NA",
        "UP-B",
    ]


def test_price_readers_return_one_row_per_line_after_header(spark, tmp_path):
    lines = [
        "",
        "2024-01-01,1",
        "   ",
        "2024-01-02,2,x\ry",
        "2024-01-03,3" + "," * 21_000,
    ]
    write_file(tmp_path / "A.csv", *lines)
    landed_prices = formats.parse_landed_prices(
        make_source_df(
            spark, "landing_lines", make_landing_rows("hist", *lines, file_name="A.csv")
        )
    )
    for prices in (formats.read_price_files(spark, str(tmp_path)), landed_prices):
        expected = [
            (None, None),
            *((january_date(day), float(day)) for day in (1, 2, 3)),
        ]
        assert_rows_equal(prices.select("trade_date", "open_price"), expected)


def test_symbol_files_are_read_line_by_line(spark, tmp_path):
    write_file(tmp_path / "list/0.txt", "header", "A|x\ry|Q|G|N|1|N|N|A")
    write_file(
        tmp_path / "meta/0.csv",
        "Symbol,Own  Note",
        " ",
        'B,"x, ""y""\r"' + "," * 21_000,
        'C,5" disc',
    )
    directory = formats.read_symbol_directory(spark, str(tmp_path / "list"))
    assert_rows_equal(directory.select("symbol", "security_name"), [("A", "x\ry")])
    metadata = formats.read_symbol_metadata(spark, str(tmp_path / "meta"))
    assert_rows_equal(
        metadata.select("symbol", "own_note"),
        [(" ", None), ("B", 'x, "y"\r'), ("C", '5" disc')],
    )
    with pytest.raises(ValueError, match="only folders"):
        formats.read_price_files(spark, str(tmp_path))


def test_load_prices_nulls_invalid_fields_and_is_idempotent(spark, tmp_path):
    lines = [
        "2024-01-02,1,x,,4,5,3000000000,surplus\r",
        "",
        "soon,1",
        "2024-01-02,1,2,3,4,5,100.0",
    ]
    write_file(tmp_path / "hist/A.W$=.csv", PRICE_HEADER, *lines)
    write_file(tmp_path / "hist/EMPTY.csv", PRICE_HEADER)
    for _ in range(2):
        prices = market_job.load_prices(
            spark, str(tmp_path), str(tmp_path / "processed")
        )
    expected = [
        ("A.W$=", january_date(2), 1.0, None, None, 4.0, 5.0, 3_000_000_000),
        ("A.W$=", None, 1.0, None, None, None, None, None),
        ("A.W$=", january_date(2), 1.0, 2.0, 3.0, 4.0, 5.0, None),
    ]
    assert_rows_equal(prices, expected)


@pytest.mark.parametrize(
    "document, expected",
    [
        (
            '{"A": {"x": "\\u00e9", "X": null}, "B": {"x": " b"}, "C": {}}',
            [("A", "x", "é"), ("A", "X", None), ("B", "x", " b")],
        ),
        ('{"A": {"old": "1"}, "A": {"x": "1", "x": "2"}}', [("A", "x", "2")]),
        ('{"A": {"x": "1"}, "B": {"y"', []),
        ('{"A": {"x": "1"}} and more', []),
        ("{'A': {'x': '1'}}", []),
        ("", []),
    ],
)
def test_flatten_definitions(spark, document, expected):
    assert_rows_equal(
        formats.flatten_definitions(
            create_literal_df(spark, [(document,)], "value string")
        ),
        expected,
    )


def test_price_export_round_trips_and_overwrites_previous_export(
    spark, odd_dir, tmp_path
):
    prices, directory = (
        read_table(spark, odd_dir, table)
        for table in ("daily_prices", "symbol_directory")
    )
    export_dir = tmp_path / "hist"
    export.write_price_files(prices, directory, str(export_dir))
    assert_rows_equal(
        formats.read_price_files(spark, str(export_dir)), prices.collect()
    )

    write_file(tmp_path / "definitions/definitions.json", "{}")
    data = market_job.export_and_report(
        directory.filter("symbol = 'NA'"), prices, str(tmp_path), str(tmp_path / "out")
    )
    assert_rows_equal(data.prices, prices.filter("symbol = 'NA'").collect())
    assert [path.name for path in export_dir.glob("[!._]*")] == ["NA.csv"]
    lines = (export_dir / "NA.csv").read_text().splitlines()
    assert lines[:2] == [PRICE_HEADER, "2024-01-22,,,,,1.0,5"]
    assert lines[1:-1] == sorted(lines[1:-1]) and lines[-1] == ",,,,,3.0,1"


def test_symbol_metadata_round_trips_in_listing_order(spark, odd_dir, tmp_path):
    directory = read_table(spark, odd_dir, "symbol_directory")
    for listings in (directory.limit(1), directory):
        symbols.write_symbol_metadata(listings, str(tmp_path))
    expected = directory.orderBy("listing_no").drop("listing_no").collect()
    assert_rows_equal(formats.read_symbol_metadata(spark, str(tmp_path)), expected)
    part_files = sorted(tmp_path.glob("*.csv"))
    written_symbols = [
        row["Symbol"]
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert written_symbols == [row.symbol or "" for row in expected]


def test_pagination_counts_only_tradable_listings(spark):
    listings = [dict(listing_no=10 * n, test_issue="NY"[n % 2]) for n in range(10)]
    directory = make_source_df(spark, "symbol_directory", listings[::-1])
    assert_rows_equal(
        symbols.get_listings_page(directory, offset=1, limit=2).select("listing_no"),
        [(20,), (40,)],
    )
    assert_rows_equal(
        symbols.get_listings_page(directory, offset=4, limit=2).select("listing_no"),
        [(80,)],
    )


def test_crosstab_has_one_gap_filled_column_per_selected_fund(spark):
    prices = [
        *make_price_bars("A.W", [1.0, None, 3.0], first_day="2024-01-01"),
        *make_price_bars("B", [5.0], first_day="2024-01-02"),
    ]
    listings = [
        dict(listing_no=n, symbol=symbol, etf="Y")
        for n, symbol in enumerate(["A.W", "B", "C"])
    ]
    tables = make_source_df(spark, "daily_prices", prices), make_source_df(
        spark, "symbol_directory", listings
    )
    crosstab = funds.price_crosstab(*tables, ["B", "A.W", "C"])
    assert crosstab.columns == ["trade_date", "B", "A.W", "C"]
    assert crosstab.collect() == [
        (january_date(day), 5.0, float(day), None) for day in (1, 2, 3)
    ]


def test_refresh_symbol_directory_saves_listings_and_returns_changes(spark, tmp_path):
    header = SYMBOL_HEADER.replace(",", "|")
    write_file(
        tmp_path / "list/b.txt",
        header,
        "NA|n|Q||N|1|N||NA",
        "SAME|s|||N|1|N",
        "Written today||||",
    )
    write_file(
        tmp_path / "list/a.txt",
        header,
        "NEW|n|A||N|1|N|D",
        "GONE|g|N||N|1|Y",
        "NA|n|N||N|1|N||NA",
    )
    previous = [
        dict(symbol="NA", listing_exchange="N"),
        dict(symbol="SAME"),
        dict(symbol="GONE"),
    ]
    previous = make_source_df(
        spark,
        "symbol_directory",
        [dict(row, listing_no=n, test_issue="N") for n, row in enumerate(previous)],
    )
    database = Database(spark, "listings", tmp_path / "tables")
    assert_rows_equal(
        symbols.refresh_symbol_directory(previous, str(tmp_path / "list"), database),
        [
            ("NA", "changed", "N", "Q", None, None),
            ("NEW", "added", None, "A", None, "D"),
            ("GONE", "removed", None, None, None, None),
        ],
    )
    assert symbols.refresh_symbol_directory(
        database.table("symbol_directory"), str(tmp_path / "list"), database
    ).isEmpty()


def parse_price_lines(spark, *lines):
    return formats.parse_landed_prices(
        make_source_df(
            spark,
            "landing_lines",
            make_landing_rows("hist", PRICE_HEADER, *lines, file_name="A.csv"),
        )
    )


def test_merge_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    price_history = history.PriceHistory(spark, str(tmp_path))
    price_history.seed(
        make_source_df(
            spark,
            "daily_prices",
            [
                *make_price_bars("A", [1.0, 2.0, 3.0], first_day="2024-01-31"),
                dict(symbol="A"),
            ],
        )
    )
    january_files = sorted((tmp_path / "bars/month_start=2024-01-01").iterdir())

    def truncate_partition_and_fail(df, path):
        df.drop("month_start").limit(0).write.parquet(
            f"{path}/month_start=2024-02-01", mode="overwrite"
        )
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(history, "write_months", truncate_partition_and_fail)
        price_history.merge(parse_price_lines(spark, "2024-02-01,,,,,20"))

    for action in ("inserted", "updated"):
        merged = price_history.merge(
            parse_price_lines(spark, "2024-03-01,,,,,40", "never,,,,,50")
        )
        assert_rows_equal(
            merged.select("adj_close", "merge_action"),
            [(1.0, "kept"), (20.0, "kept"), (3.0, "kept"), (40.0, action)],
        )
        assert_rows_equal(
            price_history.read().select("adj_close"), [(1.0,), (20.0,), (3.0,), (40.0,)]
        )
    assert sorted((tmp_path / "bars/month_start=2024-01-01").iterdir()) == january_files
    assert_rows_equal(price_history.undated().select("adj_close"), [(None,), (50.0,)])


def test_missing_prices_can_be_skipped_instead_of_counted_as_zero(spark):
    prices = make_source_df(
        spark, "daily_prices", make_price_bars("A", [2.0, None, 4.0])
    )
    assert monthly.monthly_statistics(prices).first().close_price_average == 2.0
    assert (
        monthly.monthly_statistics(prices, fill=None).first().close_price_average == 3.0
    )
    assert monthly.percentile_report(
        prices, fill=None
    ).first().actual_percentile_95 == pytest.approx(3.9)
