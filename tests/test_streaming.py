"""Tests for streaming jobs across batches, restarts and failures. Malformed payloads are synthetic."""

import random
import time
from dataclasses import replace
from itertools import accumulate
from statistics import mean, stdev

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, timestamp_seconds
from pyspark.sql.types import StructType

from tests.building import (
    ABSENT,
    FileStreamSource,
    timestamp_at,
    make_df,
    make_heartbeat,
    make_message,
)
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.measuring import counted_work
from tests.test_points import make_recording_server
from tickfold.functions.clock import DAY, HOUR
from tickfold.operators.messages import delay_seconds, parse_ticks
from tickfold.operators.windows import SlidingWindow
from tickfold.schemas import MESSAGE_SCHEMA
from tickfold.session import ROCKSDB_STATE_CONF
from tickfold.sources.replay import Replay
from tickfold.storage.batch_table import BatchTable
from tickfold.storage.files import materialize
from tickfold.storage.point_store import PointStore
from tickfold.streaming import app, monitors, signals
from tickfold.streaming.feed import (
    LIVE_RETURN_SCHEMA,
    FeedRules,
    all_windows,
    arrival_returns,
    live_minute_bars,
    live_returns,
)
from tickfold.streaming.intake import MessageIngestor, DeadLetterTable
from tickfold.streaming.progress import ProgressLogger
from tickfold.streaming.quotes import QuoteTable, start_latest_quotes
from tickfold.streaming.runner import QueryRunner, await_all
from tickfold.streaming.sessions import SESSION_CLOSE_SCHEMA, SessionCloseWriter
from tickfold.streaming.statistics import RunningStatistics

# Three micro-batches. Symbol A gains 10% in the window ending at 15 and loses 20% in the one ending at 115.
SESSION_BATCHES = [
    [
        make_message(1, 5, 100),
        make_message(2, 6, 500),
        (3, timestamp_at(8), "A", b"{"),
        make_message(4, 35, symbol="B"),
    ],
    [
        make_message(2, 6, 500),
        make_message(5, 7, 110, delay=30),
        make_message(6, 8, 1, delay=31),
        make_message(7, 105, 50),
    ],
    [make_message(8, 106, 40), make_message(9, 9999, delay=-9890)],
]
HISTORICAL_RETURNS = [0.01, 0.03]

# Keeps windows open at the end of a run, for tests that deliver more messages afterwards.
NO_IDLE_TIMEOUT_RULES = FeedRules(quiet_seconds=None)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def runner(tmp_path):
    return QueryRunner(
        str(tmp_path / "checkpoint"), None, {"spark.sql.shuffle.partitions": "2"}
    )


@pytest.fixture
def history_file(tmp_path):
    path = tmp_path / "A" / "past.csv"
    path.parent.mkdir()
    path.write_text(
        "open,close\n" + "".join(f"{value},{value}\n" for value in HISTORICAL_RETURNS)
    )
    return path


@pytest.fixture
def store(spark, tmp_path):
    return PointStore(spark, str(tmp_path / "points"))


def expected_session_points():
    values = list(HISTORICAL_RETURNS)
    for window_end, window_return in ((15, 0.1), (115, -0.2)):
        values.append(window_return)
        returns = dict.fromkeys(("open", "high", "low", "close"), window_return) | {
            "volume": 7.0
        }
        yield from (
            ("time_seriesA", "return", timestamp_at(window_end), *field)
            for field in returns.items()
        )
        for price_type in ("Open", "Close"):
            statistics = {
                f"avg{price_type}Return": mean(values),
                f"std{price_type}Return": stdev(values),
                f"volatility{price_type}": mean(values) / stdev(values),
            }
            yield from (
                ("A_HISTORICAL", "return", timestamp_at(window_end), *field)
                for field in statistics.items()
            )


def assert_session_points(store):
    assert_rows_equal(
        store.values().drop("write_id", "n_writes"), expected_session_points()
    )


def test_app_writes_both_series_and_dead_letters_rejected_messages(
    spark, inbox, runner, history_file, store, tmp_path, capsys
):
    dead_letter_path = str(tmp_path / "aside")
    stream = inbox.deliver(*SESSION_BATCHES)
    await_all(
        app.start_market_app(
            stream, str(history_file), store, runner, side_path=dead_letter_path
        )
    )
    assert_session_points(store)
    assert all(
        len(list(write_dir.glob("*.parquet"))) <= 2
        for write_dir in tmp_path.glob("points/*/write=*")
    )

    dead_letters = DeadLetterTable(spark, dead_letter_path)
    assert_rows_equal(
        dead_letters.quarantined(), [(3, timestamp_at(8), "bad_json", b"{", None)]
    )
    late_or_early_df = dead_letters.untimely().select("message_id", "timeliness")
    assert_rows_equal(late_or_early_df, [(6, "late"), (9, "early")])
    stdout = capsys.readouterr().out
    assert '{"symbol": "A"' in stdout and "A_HISTORICAL" in stdout


def test_app_resumes_from_checkpoint_after_stop(
    spark, inbox, runner, history_file, store
):
    live_runner = QueryRunner(runner.checkpoint, "100 milliseconds", runner.settings)
    queries = app.start_market_app(
        inbox.deliver(SESSION_BATCHES[0]), str(history_file), store, live_runner
    )
    for query in queries[:-1]:
        query.processAllAvailable()
    for query in queries:
        query.stop()

    history_file.write_text("open,close\n9,9\n")
    await_all(
        app.start_market_app(
            inbox.deliver(*SESSION_BATCHES[1:]), str(history_file), store, runner
        )
    )
    assert_session_points(store)
    stats_df = RunningStatistics(spark, runner).current()
    assert_rows_equal(
        stats_df.select("n_history", "n_windows", "last_window_end"),
        [(2, 2, timestamp_at(115))],
    )


def test_batch_retry_after_write_is_idempotent(inbox, runner, history_file, store):
    class FailAfterWriteSink:
        def write(self, points):
            store.write(points)
            raise OSError("connection lost")

    stream = inbox.deliver(*SESSION_BATCHES)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        await_all(
            app.start_market_app(
                stream, str(history_file), FailAfterWriteSink(), runner
            )
        )
    assert not stream.sparkSession.streams.active

    await_all(app.start_market_app(stream, str(history_file), store, runner))
    assert_session_points(store)
    assert store.values().agg(F.max("n_writes")).first()[0] == 2


def test_open_windows_survive_a_restart_on_rocksdb(inbox, runner, history_file, store):
    runner = replace(runner, settings={**runner.settings, **ROCKSDB_STATE_CONF})
    for batches, rules in (
        (SESSION_BATCHES[:2], NO_IDLE_TIMEOUT_RULES),
        (SESSION_BATCHES[2:], FeedRules()),
    ):
        stream = inbox.deliver(*batches)
        await_all(
            app.start_market_app(stream, str(history_file), store, runner, rules=rules)
        )
    assert_session_points(store)


def wait_until(condition, queries):
    deadline = time.monotonic() + 120
    try:
        while not condition():
            assert time.monotonic() < deadline and not any(
                query.exception() for query in queries
            )
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()


def test_idle_timeout_flushes_open_windows(inbox, runner, history_file, store):
    live_runner = replace(runner, interval="200 milliseconds")
    rules = FeedRules(quiet_seconds=1)
    stream = inbox.deliver(sum(SESSION_BATCHES, []))
    queries = app.start_market_app(
        stream, str(history_file), store, live_runner, rules=rules
    )
    wait_until(lambda: store.points().count() == 4, queries)
    assert_session_points(store)


def test_staged_batches_are_deleted_once_consumed(
    spark, inbox, runner, store, tmp_path
):
    table = BatchTable(spark, str(tmp_path / "returns"), LIVE_RETURN_SCHEMA)
    ingestor = MessageIngestor(
        inbox.deliver(), replace(runner, interval="200 milliseconds")
    )
    staging_dir = tmp_path / "checkpoint" / "staged" / "messages"
    seconds = iter(range(10**6))

    def deliver_and_check_first_batch_deleted():
        second = next(seconds)
        inbox.deliver([make_message(second, second)])
        return (
            any(staging_dir.glob("batch=[1-9]*"))
            and not (staging_dir / "batch=0").exists()
        )

    wait_until(
        deliver_and_check_first_batch_deleted,
        app.start_return_points(ingestor, store, table),
    )


def test_symbol_invalid_in_line_protocol_does_not_stop_app(
    inbox, runner, history_file, tmp_path
):
    rows = [
        make_message(n, 5 + n % 2, symbol="A" if n < 2 else "A\nB") for n in range(4)
    ]
    (tmp_path / "sent").mkdir()
    server = make_recording_server(tmp_path / "sent", [])
    await_all(
        app.start_market_app(inbox.deliver(rows), str(history_file), server, runner)
    )
    sent_lines = [
        line
        for path in (tmp_path / "sent").iterdir()
        for line in path.read_text().split("\n")[1:]
    ]
    assert sorted(line.split(",")[0] for line in sent_lines) == [
        "A_HISTORICAL",
        "time_seriesA",
    ]


def test_sessions_close_once_across_restarts(
    spark, inbox, runner, history_file, store, tmp_path
):
    def make_price_move(start, price):
        return [
            make_message(start, start + 5, 100, delay=0),
            make_message(start + 1, start + 6, price, delay=0),
        ]

    # An invalid message exactly an hour later keeps the first session open.
    runs = [
        [*make_price_move(0, 110), (2, timestamp_at(6 + HOUR), None, b"{")],
        make_price_move(2 * HOUR, 120),
        [*make_price_move(DAY, 50), make_message(3, DAY + 99, symbol="B")],
        [],
    ]
    path = str(tmp_path / "closing")
    for run_index, rows in enumerate(runs):
        rules = FeedRules(
            arrival_clock=True, quiet_seconds=60 if run_index >= 2 else None
        )
        options = {"rules": rules, "closing_path": path, "preview_rows": 0}
        await_all(
            app.start_market_app(
                inbox.deliver(rows), str(history_file), store, runner, **options
            )
        )
    expected = [
        (
            "A",
            timestamp_at(2 * HOUR + 6),
            2,
            timestamp_at(2 * HOUR + 15),
            0.2,
            4,
            4,
            mean([*HISTORICAL_RETURNS, 0.1, 0.2]),
        ),
        (
            "A",
            timestamp_at(DAY + 100),
            1,
            timestamp_at(DAY + 15),
            -0.5,
            5,
            5,
            mean([*HISTORICAL_RETURNS, 0.1, 0.2, -0.5]),
        ),
    ]
    session_close_df = BatchTable(spark, path, SESSION_CLOSE_SCHEMA).read()
    assert_rows_equal(session_close_df.select(session_close_df.columns[:8]), expected)


@pytest.fixture
def close_sessions(spark, runner, tmp_path):
    """Return a function that runs one batch through a `SessionCloseWriter`.

    The function returns the closed sessions and the writer's read and shuffle metrics.
    """
    path = str(tmp_path / "closing")
    writer = SessionCloseWriter(spark, path, runner)
    statistics = RunningStatistics(spark, runner)

    def process_batch(rows, batch_id, dropped_columns=()):
        aggregated_df = all_windows(
            make_df(spark, MESSAGE_SCHEMA, rows), FeedRules(arrival_clock=True)
        )
        windows_df = materialize(aggregated_df, "windows")
        # Store the statistics without `dropped_columns`, then replay the same batch.
        statistics.advance(
            windows_df.filter("is_return").drop(*dropped_columns), batch_id
        )
        returns_with_stats_df = statistics.advance(
            windows_df.filter("is_return"), batch_id
        )
        with counted_work(spark) as metrics:
            writer.advance(windows_df, returns_with_stats_df, batch_id)
        session_close_df = BatchTable(spark, path, SESSION_CLOSE_SCHEMA).read()
        return (
            session_close_df.select(
                "symbol", "session_end", "n_windows", "last_close_return"
            ),
            metrics,
        )

    return process_batch


def test_session_close_scans_windows_and_statistics_once_without_shuffling_them(
    close_sessions,
):
    n_windows = 200
    rows = [
        make_message(n, n // 2 * 10 + 5 + n % 2, delay=0) for n in range(2 * n_windows)
    ]
    session_close_df, metrics = close_sessions([*rows, make_heartbeat(DAY + 5)], 0)
    assert_rows_equal(session_close_df, [("A", rows[-1][1], n_windows, 0.0)])
    assert (
        2 * n_windows <= metrics["read"] < 2.1 * n_windows
        and metrics["shuffled"] < 0.1 * n_windows
    )


@pytest.mark.parametrize("without", [(), ("last_seen",)])
def test_messages_without_a_return_keep_a_session_open_across_batches(
    close_sessions, without
):
    def make_tick_pair(start, first_price, last_price):
        return [
            make_message(start, start + 5, first_price, 0),
            make_message(start + 1, start + 6, last_price, 0),
        ]

    single_tick = make_message(-2, 4 * HOUR + 6, delay=0, symbol="B")
    batches = [
        [
            *make_tick_pair(0, 0, 1) * 2,
            *make_tick_pair(2 * HOUR, 100, 110),
            (-1, timestamp_at(3 * HOUR + 6), None, None),
        ],
        [single_tick, single_tick, make_heartbeat(DAY)],
        [make_heartbeat(2 * DAY)],
    ]
    for batch_id, rows in enumerate(batches):
        session_close_df, _ = close_sessions(rows, batch_id, without)
    assert_rows_equal(
        session_close_df,
        [("A", timestamp_at(6), 1, None), ("A", timestamp_at(4 * HOUR + 6), 1, 0.1)],
    )


def test_window_longer_than_session_gap_matches_its_session_and_preserves_returns_schema(
    spark, inbox, runner, history_file, store, tmp_path
):
    stream = inbox.deliver([make_message(1, 5, delay=0), make_message(2, 6, delay=0)])
    paths = {
        "returns_path": str(tmp_path / "returns"),
        "closing_path": str(tmp_path / "closing"),
    }
    rules = FeedRules(SlidingWindow(DAY, DAY), arrival_clock=True)
    await_all(
        app.start_market_app(
            stream, str(history_file), store, runner, rules=rules, **paths
        )
    )
    session_close_df = BatchTable(
        spark, paths["closing_path"], SESSION_CLOSE_SCHEMA
    ).read()
    assert_rows_equal(
        session_close_df.select("symbol", "session_end", "n_windows"),
        [("A", timestamp_at(6), 1)],
    )
    returns_df = spark.read.parquet(paths["returns_path"]).drop("batch")
    assert returns_df.count() == 1
    assert (
        returns_df.columns
        == StructType.fromDDL(app.RETURN_WITH_STATISTICS_SCHEMA).names
    )


def test_batch_without_returns_writes_nothing(
    inbox, runner, history_file, store, tmp_path
):
    stream = inbox.deliver([make_message(1, 0)], [make_heartbeat(1000)])
    await_all(app.start_market_app(stream, str(history_file), store, runner))
    assert not (tmp_path / "points").exists()


def test_default_trigger_interval_is_ten_seconds():
    assert QueryRunner("anywhere").interval == "10 seconds"


def make_random_feed():
    """Return messages in publish order, with early, on-time and late ticks and some duplicates."""
    rng = random.Random(0)
    rows = [
        make_message(
            message_id,
            rng.randrange(300),
            rng.choice([0, 99, 100, 101]),
            rng.choice([-1, 0, 5, 20, 21, 30, 90]),
            symbol=rng.choice("AAAB"),
            id=rng.choice([None, "x", "y"]),
        )
        for message_id in range(400)
    ]
    return sorted(rows + rows[::7], key=lambda row: row[1])


@pytest.mark.parametrize("count_ticks", [False, True])
@pytest.mark.parametrize("returns_of", [live_returns, arrival_returns])
def test_streaming_result_matches_batch_result(
    spark, inbox, runner, tmp_path, returns_of, count_ticks
):
    rules = FeedRules(SlidingWindow(20, 15), max_delay_seconds=20)
    rows = make_random_feed()
    batches = (rows[start : start + 97] for start in range(0, len(rows), 97))
    returns_stream = returns_of(
        inbox.deliver(*batches, [make_heartbeat(DAY)]), rules, count_ticks
    )
    output_path = str(tmp_path / "returns")
    await_all([runner.to_table("returns", returns_stream.drop("window"), output_path)])

    actual_df = spark.read.parquet(output_path)
    deduplicated_df = make_df(spark, MESSAGE_SCHEMA, set(rows))
    assert_tables_equal(
        actual_df, returns_of(deduplicated_df, rules, True).select(*actual_df.columns)
    )


def test_rejected_messages_are_dead_lettered_exactly_once(
    spark, inbox, runner, store, tmp_path
):
    rules = FeedRules(SlidingWindow(40, 15), max_delay_seconds=20)
    malformed_rows = [
        (-second, timestamp_at(second), None, b"{") for second in range(1, 300, 7)
    ]
    rows = sorted(make_random_feed() + malformed_rows * 2, key=lambda row: row[1])
    ingestor = MessageIngestor(inbox.deliver(rows[:200], rows[190:]), runner, rules)
    table = BatchTable(spark, str(tmp_path / "returns"), LIVE_RETURN_SCHEMA)
    dead_letters = ingestor.side_table
    await_all(app.start_return_points(ingestor, store, table))

    messages_df = make_df(spark, MESSAGE_SCHEMA, rows)
    assert_tables_equal(
        table.read(), live_returns(messages_df, rules, count_ticks=True).drop("window")
    )
    assert_rows_equal(
        dead_letters.quarantined().select("message_id"),
        [row[:1] for row in malformed_rows],
    )
    late_or_early_df = parse_ticks(messages_df).filter(~delay_seconds().between(0, 20))
    assert_tables_equal(dead_letters.untimely().drop("timeliness"), late_or_early_df)


@pytest.mark.parametrize("arrival_clock", [False, True])
def test_out_of_order_messages_are_either_aggregated_or_dead_lettered(
    spark, inbox, runner, store, tmp_path, arrival_clock
):
    rng = random.Random(0)
    rows = sorted(set(make_random_feed()))
    rows.sort(key=lambda row: row[1].timestamp() + rng.uniform(0, 200))
    table = BatchTable(spark, str(tmp_path / "returns"), LIVE_RETURN_SCHEMA)
    for start, idle_timeout_seconds in ((0, None), (140, None), (280, 60)):
        rules = FeedRules(
            arrival_clock=arrival_clock, quiet_seconds=idle_timeout_seconds
        )
        ingestor = MessageIngestor(
            inbox.deliver(rows[start : start + 140]), runner, rules
        )
        await_all(app.start_return_points(ingestor, store, table))

    rejected_df = ingestor.side_table.out_of_order()
    assert rejected_df.count() > 20
    accepted_df = make_df(spark, MESSAGE_SCHEMA, rows).join(
        rejected_df, "message_id", "anti"
    )
    assert_tables_equal(
        table.read(), live_returns(accepted_df, rules, count_ticks=True).drop("window")
    )


def test_late_messages_add_no_state_and_are_dead_lettered_immediately(
    spark, inbox, runner, store, tmp_path
):
    stream = inbox.deliver([make_message(n, n, delay=99) for n in range(50)])
    ingestor = MessageIngestor(stream, runner, NO_IDLE_TIMEOUT_RULES)
    table = BatchTable(spark, str(tmp_path / "returns"), LIVE_RETURN_SCHEMA)
    (query,) = app.start_return_points(ingestor, store, table)
    await_all([query])
    assert {
        state.numRowsTotal
        for progress in query.recentProgress
        for state in progress.stateOperators
    } == {0}
    assert ingestor.side_table.untimely().count() == 50


def test_ingestor_rereads_only_rejected_messages(spark, inbox, runner):
    malformed_rows = [
        (-1, timestamp_at(1), None, b"{"),
        (-2, timestamp_at(2), None, None),
    ]
    rows = [
        *(make_message(message_id, 7) for message_id in range(500)),
        *malformed_rows,
    ]
    ingestor = MessageIngestor(inbox.deliver(rows), runner, NO_IDLE_TIMEOUT_RULES)
    with counted_work(spark) as metrics:
        ingestor.start(lambda messages: [])
    assert metrics["read"] == len(rows) + len(malformed_rows)
    assert_rows_equal(
        ingestor.side_table.quarantined().select("message_id"), [(-1,), (-2,)]
    )


def test_ingestor_handles_empty_duplicate_and_all_invalid_batches(
    spark, inbox, runner, store, tmp_path
):
    ticks = [make_message(1, 105, 100), make_message(2, 106, 110)]
    batches = (
        [],
        [(3, None, None, None)] * 2,
        [make_heartbeat(0)],
        ticks * 2,
        [],
        [make_message(4, 0)],
    )
    ingestor = MessageIngestor(inbox.deliver(*batches), runner)
    table = BatchTable(spark, str(tmp_path / "returns"), LIVE_RETURN_SCHEMA)
    await_all(app.start_return_points(ingestor, store, table))
    assert_rows_equal(
        table.read().select("window_end", "n_ticks", "close_return"),
        [(timestamp_at(115), 2, 0.1)],
    )
    assert_rows_equal(
        ingestor.side_table.quarantined(), [(3, None, "empty", None, None)]
    )
    assert_rows_equal(ingestor.side_table.out_of_order().select("message_id"), [(4,)])


@pytest.mark.parametrize("is_split", [True, False])
def test_batch_retry_after_staging_preserves_rejected_messages(
    spark, inbox, runner, store, tmp_path, monkeypatch, is_split
):
    original_append = BatchTable.append

    def stage_and_fail(table, df, batch_id, options=None):
        if is_split:
            original_append(table, df, batch_id, options)
        else:
            original_append(table, df.drop("is_set_aside"), batch_id)
        raise OSError("connection lost")

    table = BatchTable(spark, str(tmp_path / "returns"), LIVE_RETURN_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(BatchTable, "append", stage_and_fail)
        app.start_return_points(
            MessageIngestor(inbox.deliver(SESSION_BATCHES[0]), runner), store, table
        )
    for rows, rules in (
        (SESSION_BATCHES[1], NO_IDLE_TIMEOUT_RULES),
        (SESSION_BATCHES[2], FeedRules()),
    ):
        ingestor = MessageIngestor(inbox.deliver(rows), runner, rules)
        await_all(app.start_return_points(ingestor, store, table))
    assert_rows_equal(
        table.read().select("window_end", "close_return"),
        [(timestamp_at(15), 0.1), (timestamp_at(115), -0.2)],
    )
    assert_rows_equal(ingestor.side_table.quarantined().select("message_id"), [(3,)])
    assert_rows_equal(ingestor.side_table.untimely().select("message_id"), [(6,), (9,)])


def test_live_bars_count_each_on_time_tick_once(spark, inbox, runner, tmp_path):
    path = str(tmp_path / "bars")
    stream = inbox.deliver(*SESSION_BATCHES, [make_heartbeat(1000)])
    await_all([runner.to_table("bars", live_minute_bars(stream), path)])
    expected = [
        ("A", timestamp_at(0), 3, 100.0, 500.0, 100.0, 110.0, 21.0, 710 / 3),
        ("B", timestamp_at(0), 1, 100.0, 100.0, 100.0, 100.0, 7.0, 100.0),
        ("A", timestamp_at(60), 2, 50.0, 50.0, 40.0, 40.0, 14.0, 45.0),
    ]
    assert_rows_equal(spark.read.parquet(path), expected)


def test_window_with_many_ticks_uses_one_state_row(inbox, runner, tmp_path):
    rows = [make_message(message_id, 7) for message_id in range(500)]
    query = runner.to_table(
        "returns", live_returns(inbox.deliver(rows)), str(tmp_path / "returns")
    )
    await_all([query])
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]


def test_message_dropped_by_watermark_is_logged(spark, inbox, runner, tmp_path, caplog):
    stream = inbox.deliver(
        [make_message(1, 500)], [make_message(2, 501)], [make_message(3, 0)]
    )
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        await_all(
            [
                runner.to_table(
                    "returns", live_returns(stream), str(tmp_path / "returns")
                )
            ]
        )
        deadline = time.monotonic() + 30
        while "out of order" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert "batch 2: dropped messages" in caplog.text


def test_arrival_returns_do_not_require_event_time(spark):
    rows = [
        make_message(2, 5, 10, delay=0, timestamp=ABSENT),
        make_message(1, 0, 20, delay=9, timestamp="?"),
    ]
    returns_df = arrival_returns(make_df(spark, MESSAGE_SCHEMA, rows))
    assert_rows_equal(
        returns_df.select("window_end", "close_return"), [(timestamp_at(15), 1.0)]
    )


def test_price_points_keep_last_tick_per_second_regardless_of_arrival_order(
    inbox, runner, store
):
    last_tick = make_message(1, 0, 3, id="b", volume=None)
    stream = inbox.deliver(
        [last_tick, make_message(2, 0, 1)], [make_message(3, 0, 2, delay=9999, id="B")]
    )
    await_all(app.start_price_points(stream, store, runner, tag="raw"))
    assert_rows_equal(
        store.columns("close", "volume"),
        [(timestamp_at(0), "time_seriesA", "raw", 3.0, None, 1)],
    )


def test_late_tick_updates_open_but_not_latest_price(spark, inbox, runner, tmp_path):
    quotes = QuoteTable(spark, str(tmp_path / "quotes"))
    today_batch = [
        make_message(2, DAY + 2 * HOUR, 110),
        make_message(3, DAY + 9999, 1, delay=-9000),
    ]
    late_batch = [
        make_message(4, DAY, 100, delay=99),
        make_message(1, 0, 7),
        today_batch[0],
    ]
    for batches in ([today_batch, today_batch], [late_batch]):
        await_all(start_latest_quotes(inbox.deliver(*batches), quotes, runner))
    assert_rows_equal(
        quotes.read(), [("A", timestamp_at(DAY + 2 * HOUR), 2, 110.0, 100.0, 0.1, 2)]
    )


def test_quotes_are_unchanged_when_batches_arrive_in_reverse_order(
    spark, inbox, runner, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickfold.streaming.quotes._BATCHES_PER_FOLD", 2)
    rows = [
        make_message(hour * 50_000, hour * HOUR, 100 + hour) for hour in range(-24, 6)
    ]
    overlapping_batches = [rows[start : start + 28] for start in (27, 25, 20, 10, 0)]
    quotes = QuoteTable(spark, str(tmp_path / "quotes"))
    await_all(start_latest_quotes(inbox.deliver(*overlapping_batches), quotes, runner))
    assert_rows_equal(
        quotes.read(),
        [("A", timestamp_at(5 * HOUR), 250_000, 105.0, 91.0, 14 / 91, 15)],
    )
    assert len(list(tmp_path.glob("checkpoint/carried/recent-ids/batch=*"))) == 1


def test_feed_gaps_are_detected_once_across_batches_and_restarts(
    spark, inbox, runner, tmp_path
):
    def make_empty_messages(*seconds):
        return [(int(second), timestamp_at(second), "A", None) for second in seconds]

    table = BatchTable(spark, str(tmp_path / "gaps"), monitors.FEED_GAP_SCHEMA)
    await_all(
        monitors.start_feed_gaps(
            inbox.deliver(make_empty_messages(0, 60, 120.5)), table, runner
        )
    )
    resumed_stream = inbox.deliver(
        make_empty_messages(0, 300), make_empty_messages(300, 310, DAY)
    )
    await_all(monitors.start_feed_gaps(resumed_stream, table, runner))
    assert_rows_equal(
        table.read(),
        [
            ("A", timestamp_at(60), timestamp_at(120.5), 60.5),
            ("A", timestamp_at(120.5), timestamp_at(300), 179.5),
        ],
    )


def test_feed_health_aggregates_a_minute_that_spans_batches(
    spark, inbox, runner, tmp_path
):
    path = str(tmp_path / "health")
    stream = inbox.deliver(*SESSION_BATCHES, [make_heartbeat(1000)])
    await_all([runner.to_table("health", monitors.feed_health(stream), path)])
    expected = [
        (timestamp_at(0), 7, 6, 1, 0, 1, 4, 2),
        (timestamp_at(60), 3, 3, 0, 1, 0, 2, 1),
    ]
    assert_rows_equal(spark.read.parquet(path), expected)


def test_alerts_keep_baseline_across_restarts_and_are_emitted_once(
    spark, inbox, runner, tmp_path
):
    path = str(tmp_path / "alerts")
    runs = (SESSION_BATCHES[:2], HISTORICAL_RETURNS, NO_IDLE_TIMEOUT_RULES), (
        SESSION_BATCHES[2:],
        [5.0, -5.0],
        FeedRules(),
    )
    for batches, historical_returns, rules in runs:
        history_df = make_df(
            spark,
            "symbol string, close_return double",
            [("A", value) for value in historical_returns],
        )
        ingestor = MessageIngestor(inbox.deliver(*batches), runner, rules)
        await_all(signals.start_return_alerts(ingestor, history_df, path))
    expected = [
        (timestamp_at(15), 0.08 / stdev(HISTORICAL_RETURNS)),
        (timestamp_at(115), -0.22 / stdev(HISTORICAL_RETURNS)),
    ]
    assert_rows_equal(
        spark.read.parquet(path).select("window_end", "z_score"), expected
    )


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_ewma_variance_matches_recurrence_over_long_series(spark, decay):
    rng = random.Random(0)
    close_returns = [rng.gauss(0, 1) for _ in range(4000)]
    rows = [
        ("A", timestamp_at(second), value) for second, value in enumerate(close_returns)
    ]
    returns_df = make_df(
        spark, "symbol string, window_end timestamp, close_return double", rows
    )
    state_df = make_df(spark, "symbol string, n bigint, level double", [("A", 10, 2.0)])
    expected_variances = accumulate(
        close_returns, lambda acc, x: decay * acc + (1 - decay) * x**2, initial=2.0
    )
    updated_df = signals.update_ewma_variance(state_df, returns_df, decay)
    assert_rows_equal(
        updated_df.select("n", "level"), enumerate(expected_variances, start=10)
    )


def test_rolling_metrics_window_is_configurable(spark):
    returns_df = live_returns(make_df(spark, MESSAGE_SCHEMA, sum(SESSION_BATCHES, [])))
    rolling_df = signals.rolling_metrics(returns_df, SlidingWindow(600, 600))
    expected = [(timestamp_at(600), 2, -0.05)]
    assert_rows_equal(
        rolling_df.select("window_end", "n_returns", "avg_close_return"), expected
    )


def test_replay_emits_each_row_once_in_time_order(spark, runner, tmp_path):
    source_df = spark.range(900).withColumn(
        "time", timestamp_seconds(-floor(col("id") / 400))
    )
    replay = Replay(source_df, "time", str(tmp_path / "replay"), min_batches=4)
    replay.release()
    batches = []

    def collect_batch(batch_df, _):
        batches.append(batch_df.collect())

    await_all([runner.for_each_batch("all", replay.stream(), collect_batch)])
    assert len(batches) == 4
    assert sorted(row.id for batch in batches for row in batch) == list(range(900))
    timestamps = [
        timestamp
        for batch in batches
        for timestamp in sorted(row.time for row in batch)
    ]
    assert timestamps == sorted(timestamps)
