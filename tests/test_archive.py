"""Tests for returns, minute bars and data quality checks on archived ticks."""

from math import nan

import pytest

from tests.building import make_archived_tick, timestamp_at, make_df
from tests.comparing import assert_rows_equal, assert_tables_equal
from tickfold.functions.clock import DAY
from tickfold.operators import archive
from tickfold.operators.metrics import compute_return_metrics
from tickfold.operators.windows import SlidingWindow
from tickfold.schemas import ARCHIVED_TICK_SCHEMA
from tickfold.sources.tables import read_table


def make_ticks_df(spark, *rows):
    return make_df(spark, ARCHIVED_TICK_SCHEMA, rows)


def test_window_returns_compare_first_and_last_tick_prices(spark):
    rows = [
        (1, "A", timestamp_at(5), 10.0, 20.0, 5.0, 8.0, 1.0),
        make_archived_tick(2, 7, 999.0),
        make_archived_tick(2, 7, 999.0),
        (3, "A", timestamp_at(12), 11.0, 24.0, 6.5, 4.0, 30.0),
        make_archived_tick(4, 15, 22.0, volume=nan),
        make_archived_tick(5, 13, nan),
        make_archived_tick(6, 6, 50.0, "B"),
    ]
    expected = [
        ("A", timestamp_at(0), timestamp_at(15), 3, 0.1, 0.2, 0.3, -0.5, 30.0, 3),
        (
            "A",
            timestamp_at(10),
            timestamp_at(25),
            2,
            1.0,
            -1 / 12,
            31 / 13,
            4.5,
            None,
            4,
        ),
    ]
    assert_rows_equal(
        archive.window_returns(make_ticks_df(spark, *rows), count_ticks=True), expected
    )


def test_timestamp_ties_break_by_id_and_zero_price_gives_null_return(spark):
    ticks_df = make_ticks_df(
        spark,
        make_archived_tick(900, 7, 5.0),
        make_archived_tick(3, 7, 0.0),
        make_archived_tick(70, 7, 1.0),
    )
    returns_df = archive.window_returns(ticks_df, count_ticks=True)
    assert_rows_equal(
        returns_df.select("n_ticks", "close_return", "last_tick_id"), [(3, None, 900)]
    )


@pytest.mark.parametrize("length, slide", [(7, 3), (60, 60)])
def test_custom_windows_match_brute_force(spark, length, slide):
    seconds = [(i * 37) % 130 for i in range(40)]
    rows = [
        make_archived_tick(tick_id, second, 100.0 + tick_id)
        for tick_id, second in enumerate(seconds)
    ]
    expected = []
    for start in range(-2 * slide, 130, slide):
        window_ticks = sorted(
            (second, tick_id)
            for tick_id, second in enumerate(seconds)
            if start <= second < start + length
        )
        if len(window_ticks) > 1:
            first_price = 100 + window_ticks[0][1]
            last_price = 100 + window_ticks[-1][1]
            expected.append(
                (
                    timestamp_at(start + length),
                    len(window_ticks),
                    (last_price - first_price) / first_price,
                )
            )
    ticks_df = make_ticks_df(spark, *rows, *rows)
    window = SlidingWindow(length, slide)
    returns_df = archive.window_returns(ticks_df, window, count_ticks=True)
    assert_rows_equal(
        returns_df.select("window_end", "n_ticks", "close_return"), expected
    )
    assert_tables_equal(
        archive.window_returns(ticks_df, window), returns_df.drop("n_ticks")
    )


def test_skewed_window_counts_distinct_ticks_across_id_buckets(spark):
    rows = [make_archived_tick(i * 20_000, 7, 10.0 + i) for i in range(-5, 16)]
    skewed_df = make_ticks_df(spark, *rows, *rows[:4], *[rows[9]] * 300)
    returns_df = archive.window_returns(skewed_df, count_ticks=True)
    assert_rows_equal(returns_df.select("n_ticks", "close_return"), [(21, 4.0)])
    bars_df = archive.build_minute_bars(skewed_df)
    assert_rows_equal(
        bars_df.select("n_ticks", "volume", "weighted_close"), [(21, 21.0, 15.0)]
    )


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError):
        SlidingWindow(10, 15)


def test_horizon_metrics_match_window_return_metrics(spark, data_dir):
    ticks_df = read_table(spark, data_dir, "tick_archive")
    window = SlidingWindow(50, 20)
    metrics_df = archive.compute_horizon_metrics(ticks_df, [window]).drop(
        "window_seconds"
    )
    expected_df = compute_return_metrics(
        archive.window_returns(ticks_df, window)
    ).filter("n_close > 0")
    assert_tables_equal(metrics_df, expected_df.select(*metrics_df.columns))


def test_tick_returns_span_days_and_skip_invalid_ticks(spark):
    rows = [
        make_archived_tick(1, 0, 10.0),
        make_archived_tick(2, 1, None),
        *[make_archived_tick(3, DAY, 15.0)] * 2,
    ]
    returns_df = archive.tick_returns(
        make_ticks_df(spark, *rows, make_archived_tick(4, 2, 7.0, "B"))
    )
    assert_rows_equal(
        returns_df, [(3, "A", timestamp_at(DAY), 1, 0.5, 0.5, 0.5, 0.5, 1.0)]
    )


def test_suspect_ticks_report_first_matching_reason(spark):
    prices = [10.0, 21.0, 0.0, 10.0, 20.0, 4.0, 10.0, 30.0, 30.0, 90.0]
    rows = [make_archived_tick(i, i, price) for i, price in enumerate(prices)]
    rows += [
        *[make_archived_tick(20, 0, nan)] * 2,
        make_archived_tick(21, 0, 1.0, volume=-1.0),
    ]
    rows += [(22, "A", timestamp_at(0), 3.0, 2.0, 1.0, 2.0, -1.0)]
    expected_reasons = {1: "spike", 2: "non_positive", 5: "spike"}
    expected_reasons |= {20: "incomplete", 21: "bad_volume", 22: "bad_range"}
    suspects_df = archive.find_suspect_ticks(make_ticks_df(spark, *rows))
    assert_rows_equal(suspects_df.select("tick_id", "reason"), expected_reasons.items())


def test_minute_bars_weight_by_positive_volumes_only(spark):
    rows = [
        *[make_archived_tick(1, 0, 10.0, volume=1.0)] * 2,
        make_archived_tick(2, 1, 20.0, volume=3.0),
    ]
    rows += [
        make_archived_tick(3, 59, 5.0, volume=-9.0),
        make_archived_tick(4, 60, 7.0, volume=None),
    ]
    expected = [
        ("A", timestamp_at(0), 3, 10.0, 20.0, 5.0, 5.0, 4.0, 17.5),
        ("A", timestamp_at(60), 1, 7.0, 7.0, 7.0, 7.0, 0.0, None),
    ]
    assert_rows_equal(archive.build_minute_bars(make_ticks_df(spark, *rows)), expected)
