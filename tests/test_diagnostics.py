"""Tests for the autocorrelation and intraday profile of window returns."""

from statistics import correlation

from tests.building import timestamp_at, make_df
from tests.comparing import assert_rows_equal
from tickfold.functions.clock import DAY
from tickfold.operators.diagnostics import (
    compute_autocorrelation,
    compute_intraday_profile,
)


def make_returns_df(spark, **series):
    """Build a DataFrame from a `{window end in seconds: close return}` mapping per symbol."""
    rows = [
        (symbol, timestamp_at(end), value)
        for symbol in series
        for end, value in series[symbol].items()
    ]
    return make_df(
        spark, "symbol string, window_end timestamp, close_return double", rows
    )


def test_autocorrelation_pairs_only_consecutive_windows(spark):
    varying_returns = {5: 0.1, 15: 0.3, 25: -0.2, 35: 0.0, 45: None, 55: 9.0, 75: 9.0}
    result_df = compute_autocorrelation(
        make_returns_df(
            spark, A=varying_returns, B={5: 0.1, 15: 0.1, 25: 0.1}, C={5: 1.0}
        )
    )
    expected = correlation([0.1, 0.3, -0.2], [0.3, -0.2, 0.0])
    assert_rows_equal(result_df, [("A", 3, expected, 0.5), ("B", 2, None, 1.0)])


def test_intraday_profile_buckets_by_time_of_day_across_dates(spark):
    varying_returns = {5: 0.1, DAY + 295: -0.3, 305: 0.8, 315: None}
    expected = [
        ("A", 570, 2, 0.2, 0.5),
        ("A", 575, 1, 0.8, 2.0),
        ("B", 570, 1, 0.0, None),
    ]
    assert_rows_equal(
        compute_intraday_profile(make_returns_df(spark, A=varying_returns, B={5: 0.0})),
        expected,
    )
