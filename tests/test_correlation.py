"""Test the tiled correlation search against a full correlation matrix."""

import datetime

import numpy as np
import pandas as pd
import pytest

from salesmart.operators import correlation
from salesmart.operators.correlation import SeriesSet
from salesmart.queries import QUERIES
from salesmart.sources.tables import create_literal_df
from tests.compare import assert_rows_equal

THRESHOLD = 0.9


def make_series_set(spark, series_pdf, tile_rows):
    rows = [
        (
            key,
            datetime.date(2024, 1, 1) + datetime.timedelta(days=day),
            None if np.isnan(value) else float(value),
        )
        for key in series_pdf
        for day, value in enumerate(series_pdf[key])
    ]
    return SeriesSet(
        create_literal_df(spark, rows, "key string, day date, value double"), tile_rows
    )


def compute_correlation_matrix(series_pdf):
    non_constant_pdf = series_pdf.loc[:, series_pdf.nunique() > 1].sort_index(axis=1)
    matrix = non_constant_pdf.fillna(non_constant_pdf.mean()).corr()
    return matrix.mask(np.eye(len(matrix), dtype=bool))


@pytest.fixture(scope="module")
def table():
    """Build the test series, one per column.

    Includes random walks (some with missing values), scaled copies of one walk, a negated walk,
    a chain of series correlated with their neighbors, a constant series and an all-null series.
    """
    rng = np.random.default_rng(3)
    columns = {f"walk{n}": 100 + rng.normal(size=40).cumsum() for n in range(100)}
    for n in range(0, 100, 7):
        columns[f"walk{n}"][rng.choice(40, 6)] = np.nan
    columns |= {
        f"{'éZa'[n % 3]}copy{n}": columns["walk1"] * (1 + n % 4) for n in range(70)
    }
    basis_x, basis_y = rng.normal(size=(2, 40))
    columns |= {
        f"chain{n * 7 % 30}": np.cos(n / 10) * basis_x + np.sin(n / 10) * basis_y
        for n in range(30)
    }
    columns |= {
        "mirror": -columns["walk2"],
        "flat": np.full(40, 0.1),
        "void": np.full(40, np.nan),
    }
    return pd.DataFrame(columns)


@pytest.fixture(
    scope="module", params=[7, 60, 1024], ids=["many tiles", "a few tiles", "one tile"]
)
def series(spark, table, request):
    return make_series_set(spark, table, request.param)


def get_best_matches(matrix):
    return [
        (key, match_key, float(matrix[key][match_key]))
        for key, match_key in matrix.round(9).idxmax().items()
    ]


def test_best_matches_are_exact(series, table):
    assert_rows_equal(
        series.best_partners(), get_best_matches(compute_correlation_matrix(table))
    )


def test_finds_all_pairs_meeting_correlation_threshold(series, table):
    pairs = compute_correlation_matrix(table).stack().items()
    assert_rows_equal(
        series.strong_pairs(THRESHOLD),
        [(a, b, r) for (a, b), r in pairs if a < b and abs(r) >= THRESHOLD],
    )


def test_groups_are_connected_components(series, table):
    matrix = compute_correlation_matrix(table)
    reachable = (matrix.to_numpy() >= THRESHOLD) | np.eye(len(matrix), dtype=bool)
    for _ in range(8):
        reachable = reachable @ reachable
    assert_rows_equal(
        series.groups(THRESHOLD),
        zip(matrix.index, matrix.index[reachable.argmax(axis=1)]),
    )


def count_tile_pairs(monkeypatch):
    original_compare = correlation._compare
    pair_counts = []

    def compare_spy(tile_pairs_df, *args):
        pair_counts.append(tile_pairs_df.count())
        return original_compare(tile_pairs_df, *args)

    monkeypatch.setattr(correlation, "_compare", compare_spy)
    return pair_counts


def test_groups_near_duplicates_without_comparing_all_tile_pairs(spark, monkeypatch):
    rng = np.random.default_rng(7)
    base_walk = rng.normal(size=30).cumsum()
    series_pdf = pd.DataFrame(
        {f"s{n:03}": base_walk + rng.normal(scale=0.001, size=30) for n in range(200)}
    )
    pair_counts = count_tile_pairs(monkeypatch)
    assert_rows_equal(
        make_series_set(spark, series_pdf, tile_rows=5).groups(THRESHOLD),
        [(key, "s000") for key in series_pdf],
    )
    assert sum(pair_counts) == 40 + 39


def test_approximate_matches_have_exact_correlations_and_are_near_optimal(spark):
    rng = np.random.default_rng(5)
    series_pdf = pd.DataFrame(
        {f"s{n}": rng.normal(size=60).cumsum() for n in range(1500)}
    )
    matrix = compute_correlation_matrix(series_pdf)
    matches = (
        make_series_set(spark, series_pdf, tile_rows=50).near_best_partners().collect()
    )
    assert sorted(row.key for row in matches) == list(matrix.index)
    assert all(
        row.correlation == pytest.approx(matrix[row.key][row.partner], abs=1e-9)
        for row in matches
    )
    assert (
        np.mean([row.correlation >= matrix[row.key].max() - 0.02 for row in matches])
        >= 0.9
    )


def test_tile_pairs_are_compared_at_most_once_for_series_shorter_than_sketch(
    spark, monkeypatch
):
    pair_counts = count_tile_pairs(monkeypatch)
    series_pdf = pd.DataFrame(
        np.random.default_rng(1).normal(size=(3, 12)), columns=list("abcdefghijkl")
    )
    assert_rows_equal(
        make_series_set(spark, series_pdf, tile_rows=3).best_partners(),
        get_best_matches(compute_correlation_matrix(series_pdf)),
    )
    assert sum(pair_counts) <= 4 * 5 // 2


def test_single_non_constant_series_has_group_but_no_match(spark):
    series_set = make_series_set(
        spark, pd.DataFrame({"a": [1.0, 2.0], "flat": [1.0, 1.0]}), tile_rows=3
    )
    assert series_set.best_partners().collect() == []
    assert_rows_equal(series_set.groups(THRESHOLD), [("a", "a")])


def test_approximate_etf_matches_are_exact_within_single_tile(spark, sample_dir):
    expected = QUERIES["etf_best_correlation"](spark, sample_dir).collect()
    assert_rows_equal(
        QUERIES["approx_etf_best_correlation"](spark, sample_dir), expected
    )
