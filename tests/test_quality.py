"""Test the cross-row data quality checks."""

from tests.building import (
    CURRENT_RETURNS_SCHEMA,
    make_archived_tick,
    timestamp_at,
    date_at,
    make_df,
    make_message,
)
from tests.comparing import assert_rows_equal
from tickfold.operators import quality
from tickfold.operators.messages import parse_ticks
from tickfold.schemas import ARCHIVED_TICK_SCHEMA, MESSAGE_SCHEMA


def test_republished_ticks_exclude_redelivered_messages(spark):
    rows = [*[make_message(1, 0, id="x")] * 2, make_message(2, 0, id="x", symbol="B")]
    rows += [
        make_message(3, 0),
        make_message(4, 0),
        *[make_message(9, 0, 101)] * 2,
        make_message(10, 0, volume=None),
    ]
    rows += [make_message(5, 0, id="y"), make_message(6, 0, delay=9, id="y")]
    rows += [make_message(7, 0, id="z"), make_message(8, 0, 101, id="z")]
    expected = [
        (
            None,
            "A",
            timestamp_at(0),
            "content",
            2,
            timestamp_at(1),
            timestamp_at(1),
            False,
        ),
        ("y", "A", timestamp_at(0), "id", 2, timestamp_at(1), timestamp_at(9), False),
        ("z", "A", timestamp_at(0), "id", 2, timestamp_at(1), timestamp_at(1), True),
    ]
    assert_rows_equal(
        quality.find_republished_ticks(
            parse_ticks(make_df(spark, MESSAGE_SCHEMA, rows))
        ),
        expected,
    )


def test_stale_quote_detection_uses_elapsed_time_not_calendar_minutes(spark):
    prices = {0: 1.0, **dict.fromkeys(range(5, 236, 5), 2.0), 238: 3.0}
    # Edge cases: three calendar minutes in 61 seconds, two isolated ticks, exactly three minutes.
    prices |= {
        299: 4.0,
        330: 4.0,
        360: 4.0,
        400: 5.0,
        900: 5.0,
        1000: 2.0,
        1001: 2.0,
        1180: 2.0,
    }
    rows = [
        make_archived_tick(second, second, price) for second, price in prices.items()
    ]
    stale_periods_df = quality.find_stale_quotes(
        make_df(spark, ARCHIVED_TICK_SCHEMA, rows * 2)
    )
    assert_rows_equal(
        stale_periods_df,
        [
            ("A", timestamp_at(5), timestamp_at(235), 2.0, 47),
            ("A", timestamp_at(1000), timestamp_at(1180), 2.0, 3),
        ],
    )


def test_price_spike_affects_only_raw_statistics(spark):
    prices = {5: 10.0, 6: 11.0, 7: 110.0, 25: 10.0, 26: 13.0}
    rows = [
        make_archived_tick(second, second, price) for second, price in prices.items()
    ]
    impact_df = quality.compute_suspect_tick_impact(
        make_df(spark, ARCHIVED_TICK_SCHEMA, rows * 2)
    )
    columns = ("n_raw", "n_sound", "avg_raw_return", "avg_sound_return")
    assert_rows_equal(impact_df.select(*columns), [(2, 2, 5.15, 0.2)])


def test_coverage_distinguishes_misspelled_from_new_symbols(spark):
    history_df = make_df(spark, "symbol string", [("A",), ("A",), ("OLD",)])
    archive_df = make_df(
        spark,
        ARCHIVED_TICK_SCHEMA,
        [make_archived_tick(1, 0, 1.0, "a "), make_archived_tick(2, 0, None, "OLD")],
    )
    ticks_df = parse_ticks(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [make_message(1, 0), make_message(2, 0, symbol="NEW")],
        )
    )
    expected = [
        ("A", 2, None, timestamp_at(1), "ok"),
        ("OLD", 1, None, None, "no_ticks"),
        ("a ", 0, timestamp_at(0), None, "misspelled"),
        ("NEW", 0, None, timestamp_at(1), "no_history"),
    ]
    assert_rows_equal(
        quality.compute_symbol_coverage(history_df, archive_df, ticks_df), expected
    )


def test_day_is_missing_only_if_present_for_another_symbol(spark):
    rows = [("A", date_at(day)) for day in (0, 1, 2, 2, 5, 6, 9)] + [
        ("B", date_at(1)),
        ("B", date_at(6)),
    ]
    log_df = make_df(spark, "symbol string, trade_date date", rows)
    assert_rows_equal(
        quality.find_missing_days(log_df), [("B", date_at(1), date_at(6), 2)]
    )


def test_split_detection_requires_same_integer_factor_for_open_and_close(spark):
    return_pairs = [(-0.5, -0.49), (9.1, 9.0)]
    return_pairs += [(0.0, -0.5), (-1.0, -1.0), (None, -0.5), (0.01, 0.0), (-0.6, -0.6)]
    rows = [("A", date_at(day), *pair) for day, pair in enumerate(return_pairs)]
    returns_df = make_df(spark, CURRENT_RETURNS_SCHEMA, rows)
    splits_df = quality.find_suspected_splits(returns_df).select(
        "trade_date", "new_shares"
    )
    assert_rows_equal(splits_df, [(date_at(0), 2.0), (date_at(1), 0.1)])
