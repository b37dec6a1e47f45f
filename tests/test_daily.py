"""Tests for daily return statistics, risk measures and restatements."""

import random
from datetime import date
from itertools import permutations
from math import inf, log2, nan
from statistics import mean, stdev

from tests.building import (
    FileStreamSource,
    timestamp_at,
    make_close_returns_df,
    date_at,
    make_df,
)
from tests.comparing import assert_rows_equal
from tests.measuring import counted_work
from tickfold.jobs.daily import DailyReturnTable
from tickfold.operators import daily, risk
from tickfold.operators.restatements import (
    compute_metrics_per_load,
    explode_version_blocks,
)
from tickfold.schemas import DAILY_RETURN_SCHEMA
from tickfold.storage.batch_table import BatchTable
from tickfold.streaming.loads import (
    LOAD_KEY,
    LOAD_METRICS_SCHEMA,
    start_restated_metrics,
)
from tickfold.streaming.runner import QueryRunner, await_all


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    loads = [
        [
            (1, "A", date_at(0), 0.1, 0.2, timestamp_at(0)),
            (2, "A", date_at(1), 0.3, 0.4, timestamp_at(0)),
        ],
        [(5, "A", date_at(0), nan, 0.6, timestamp_at(10))] * 2,
        [(3, "A", date_at(0), 0.7, 0.8, timestamp_at(20))],
    ]
    expected = [
        ("A", date_at(0), 5, None, 0.6, timestamp_at(10), timestamp_at(0), 3),
        ("A", date_at(1), 2, 0.3, 0.4, timestamp_at(0), timestamp_at(0), 1),
    ]
    for i, ordered_loads in enumerate(list(permutations(loads))[::5]):
        table = DailyReturnTable(spark, str(tmp_path / str(i)))
        for load in (*ordered_loads, ordered_loads[0]):
            table.merge(make_df(spark, DAILY_RETURN_SCHEMA, load))
        assert_rows_equal(table.read(), expected)


def test_invalid_latest_version_does_not_fall_back_to_older_version(spark):
    rows = [
        (1, "A", date_at(0), 0.1, 0.2, timestamp_at(9)),
        (2, "A", date_at(0), 0.1, inf, timestamp_at(0)),
    ]
    assert daily.get_close_returns(make_df(spark, DAILY_RETURN_SCHEMA, rows)).isEmpty()


def test_trailing_metrics_are_unaffected_by_outlier_outside_window(spark):
    trailing_df = daily.compute_trailing_metrics(
        make_close_returns_df(spark, {"A": [1e9, None, 0.1, 0.1, 0.1]}), days=3
    )
    last_day_df = trailing_df.filter(trailing_df.trade_date == date_at(4))
    assert_rows_equal(last_day_df, [("A", date_at(4), date_at(2), 3, 0.1, 0.0, None)])


def test_compound_return_handles_zero_and_negative_factors(spark):
    series = {"A": [0.1, -3.0, *[None] * 30, 1.0], "B": [-1]}
    metrics_df = daily.compute_calendar_metrics(make_close_returns_df(spark, series))
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    expected = [("A", "month", january, -3.2), ("A", "month", february, 1.0)]
    expected += [("A", "year", january, -5.4)]
    expected += [("B", "month", january, -1.0), ("B", "year", january, -1.0)]
    assert_rows_equal(
        metrics_df.select("symbol", "grain", "period_start", "compound_return"),
        expected,
    )


def test_previous_rank_can_be_outside_top_n(spark):
    def make_series(january, february):
        return [*january, *[None] * 29, *february]

    series = {
        "A": make_series([3, 4], [1, 2]),
        "B": make_series([3, 4], [1, 1]),
        "C": make_series([1, 2], [8, 9]),
        "D": make_series([1, None], [5, 6]),
    }
    ranking_df = daily.rank_by_ratio(
        make_close_returns_df(spark, series), top=2, min_days=2
    )
    expected = [(date_at(0), 1, "A", None), (date_at(0), 2, "B", None)]
    expected += [(date_at(31), 1, "C", 3), (date_at(31), 2, "D", None)]
    assert_rows_equal(
        ranking_df.select("month_start", "place", "symbol", "previous_place"), expected
    )


def test_backtest_holds_top_ranked_symbols_of_previous_month(spark):
    def make_series(*returns_by_month):
        return [
            value
            for returns, n_days in zip(returns_by_month, (31, 28, 31))
            for value in [*returns, *[None] * 31][:n_days]
        ]

    series = {
        "A": make_series([0.3, 0.4], [0.1, -0.5], [0.2]),
        "B": make_series([0.1, 0.2], [0.5, 1.0], []),
        "C": make_series([0.1], [], [9.0]),
    }
    backtest_df = daily.backtest_ratio_strategy(
        make_close_returns_df(spark, series), top=1, min_days=2
    )
    expected = [
        (date_at(31), 1, 1, -0.45, 0.775, 0.55, 1.775),
        (date_at(59), 1, 1, 0.0, 0.1, 0.55, 1.9525),
    ]
    assert_rows_equal(backtest_df, expected)


def test_histogram_clamps_outliers_to_edge_bins(spark):
    histogram_df = daily.compute_return_histogram(
        make_close_returns_df(spark, {"A": [-1e300, -1e-9, 0.0, 0.0049, 1e300]})
    )
    expected = [(-21, 1, 0.2), (-1, 1, 0.4), (0, 2, 0.8), (20, 1, 1.0)]
    assert_rows_equal(histogram_df.select("bin", "n", "cumulative_share"), expected)


def test_drawdown_is_measured_from_running_peak(spark):
    series = {"A": [1.0, -0.5, -1.0, 0.0, 0.5], "rising": [0.1, 0.0], "falling": [-0.2]}
    expected = [
        ("A", 4, 0.5, 0.5, date_at(1), 0.25),
        ("rising", 2, 0.1, 0.0, None, 0.0),
        ("falling", 1, -0.2, 0.2, date_at(0), 0.2),
    ]
    assert_rows_equal(
        risk.compute_max_drawdown(make_close_returns_df(spark, series)), expected
    )


def test_value_at_risk_rounds_tail_size_up_to_whole_days(spark):
    returns_df = make_close_returns_df(spark, {"A": [-0.3, -0.1, *[0.01] * 19]})
    expected = [("A", 95, 21, 2, 0.1, 0.2), ("A", 99, 21, 1, 0.3, 0.3)]
    assert_rows_equal(risk.compute_value_at_risk(returns_df), expected)


def test_risk_limit_has_no_lookahead_bias(spark):
    prior_returns = [0.01, -0.01, 0.02]
    backtest_df = risk.backtest_risk_limit(
        make_close_returns_df(spark, {"A": [*prior_returns, -0.5, -0.4]}), min_days=3
    )
    limit = mean(prior_returns) - risk.Z_SCORE_99 * stdev(prior_returns)
    assert_rows_equal(backtest_df, [("A", 2023, 2, 1, 0.5, limit + 0.5)])


def test_beta_uses_equal_weighted_market_return(spark):
    series = {
        "A": [0.03, -0.03, 0.06],
        "flat": [0.03, 0.03, 0.03],
        "B": [0.0, 0.0, 0.0],
    }
    expected = [
        ("A", 3, 3.0, -0.03, 1.0),
        ("flat", 3, 0.0, 0.03, None),
        ("B", 3, 0.0, 0.0, None),
    ]
    assert_rows_equal(
        risk.compute_market_beta(make_close_returns_df(spark, series), min_days=3),
        expected,
    )


def make_restatement_log():
    """Generate out-of-order restatements of dates in three years, including outliers and nulls."""
    rng = random.Random(0)
    values = [None, nan, 1e9, 0.1, 0.1, 0.1, -0.02, 0.03]
    return [
        (
            return_id,
            rng.choice("AAB"),
            date_at(rng.choice([0, 1, 2, 400, 401, 800])),
            0.0,
            rng.choice(values),
            timestamp_at(rng.randrange(12)),
        )
        for return_id in range(60)
    ]


def expected_snapshots_per_load(rows):
    for symbol, loaded_at in {(row[1], row[5]) for row in rows}:
        rows_as_of_load = sorted(
            row for row in set(rows) if row[1] == symbol and row[5] <= loaded_at
        )
        latest_by_date = {
            trade_date: value for _, _, trade_date, _, value, _ in rows_as_of_load
        }
        values = [
            value
            for value in latest_by_date.values()
            if value is not None and value == value
        ]
        avg = mean(values) if values else None
        std = stdev(values) if len(values) > 1 else None
        ratio = avg / std if std else None
        yield symbol, loaded_at, len(latest_by_date), len(values), avg, std, ratio


def test_restated_metrics_match_full_recomputation_after_each_load(spark):
    rows = make_restatement_log()
    assert_rows_equal(
        compute_metrics_per_load(make_df(spark, DAILY_RETURN_SCHEMA, rows * 2)),
        expected_snapshots_per_load(rows),
    )


def test_full_restatement_explodes_to_at_most_n_log_n_rows(spark):
    days, rng = 1300, random.Random(0)
    rows = [
        (n, "A", date_at(n), 0.0, rng.gauss(0, 1), timestamp_at(n)) for n in range(days)
    ]
    rows += [
        (days + n, "A", date_at(n), 0.0, rng.gauss(0, 1), timestamp_at(days))
        for n in range(days)
    ]
    loads_df = make_df(spark, DAILY_RETURN_SCHEMA, rows)
    assert_rows_equal(
        compute_metrics_per_load(loads_df), expected_snapshots_per_load(rows)
    )
    assert explode_version_blocks(loads_df).count() <= len(rows) * log2(days)


def test_current_versions_are_shuffled_three_times_regardless_of_duplicates(spark):
    rows = [(n, "A", date_at(n), 0.0, n / 1000, timestamp_at(n)) for n in range(400)]
    rows.append((400, "A", date_at(7), 0.0, 0.5, timestamp_at(300)))
    with counted_work(spark) as task_metrics:
        result = compute_metrics_per_load(
            make_df(spark, DAILY_RETURN_SCHEMA, rows + rows[:1] * 2000)
        ).toArrow()
    assert_rows_equal(result, expected_snapshots_per_load(rows))
    assert len(rows) < task_metrics["shuffled"] < 3.2 * len(rows)


def test_restated_metrics_handle_null_keys_stale_loads_and_empty_input(spark):
    rows = [
        (5, "A", date_at(0), 0.0, 0.1, timestamp_at(0)),
        (6, "A", None, 0.0, 0.1, timestamp_at(0)),
        (7, None, date_at(0), 0.0, 9.0, timestamp_at(0)),
        (8, "A", date_at(0), 0.0, 9.0, None),
        (1, "A", date_at(0), 0.0, 9.0, timestamp_at(1)),
        (5, "A", date_at(0), 0.0, 0.1, timestamp_at(2)),
        (9, "A", date_at(0), 0.0, inf, timestamp_at(3)),
        (10, "A", None, 0.0, None, timestamp_at(4)),
        (11, "A", date_at(0), 0.0, 0.3, timestamp_at(5)),
    ]
    expected = [
        *(("A", timestamp_at(second), 2, 2, 0.1, 0.0, None) for second in range(3)),
        ("A", timestamp_at(3), 2, 1, 0.1, None, None),
        ("A", timestamp_at(4), 2, 0, None, None, None),
        ("A", timestamp_at(5), 2, 1, 0.3, None, None),
    ]
    assert_rows_equal(
        compute_metrics_per_load(make_df(spark, DAILY_RETURN_SCHEMA, rows)), expected
    )
    assert_rows_equal(
        compute_metrics_per_load(make_df(spark, DAILY_RETURN_SCHEMA, [])), []
    )


def test_streaming_restatements_handle_split_duplicate_and_late_loads(spark, tmp_path):
    rows = sorted(make_restatement_log(), key=lambda row: row[5])
    source = FileStreamSource(spark, tmp_path / "in", DAILY_RETURN_SCHEMA)
    runner = QueryRunner(str(tmp_path / "state"), None)
    table = BatchTable(spark, str(tmp_path / "metrics"), LOAD_METRICS_SCHEMA)
    await_all(
        start_restated_metrics(source.deliver(rows[:40], rows[41:58]), table, runner)
    )
    await_all(
        start_restated_metrics(source.deliver(rows[57:], [rows[40]]), table, runner)
    )
    assert_rows_equal(table.read_current(*LOAD_KEY), expected_snapshots_per_load(rows))
