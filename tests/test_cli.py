"""End-to-end tests of the CLI commands, from argument parsing to output files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.building import (
    make_archived_tick,
    make_arrow_table,
    timestamp_at,
    date_at,
    make_message,
    payload,
)
from tests.comparing import assert_rows_equal
from tickfold import schemas
from tickfold.cli import build_parser, main
from tickfold.jobs.daily import DailyReturnTable
from tickfold.plans.catalog import discover_queries
from tickfold.storage.point_store import PointStore
from tickfold.streaming.watchers import JOB_STARTERS


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, replacing `@` with the test's temporary directory."""

    def run_command(command):
        argv = [arg.replace("@", str(tmp_path)) for arg in command.split()]
        args = build_parser().parse_args(argv)
        args.run(spark, args)

    return run_command


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, schema, rows):
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(schema, rows), tmp_path / name / "rows.parquet")

    return write_table


@pytest.fixture(autouse=True)
def history_file(tmp_path):
    (tmp_path / "past.csv").write_text("open,close\n0.1,0.1\nnone,none\n")


def read_close_fields(spark, path):
    values_df = PointStore(spark, str(path)).values()
    close_df = values_df.filter("field IN ('close', 'avgCloseReturn')")
    return close_df.select("point_time", "field", "value")


def test_streams_corrects_and_compacts_session(spark, run, table, tmp_path):
    rows = [
        make_message(1, 0, 10),
        make_message(2, 30, 13),
        make_message(3, 50, 20, delay=6),
    ]
    table("feed", schemas.MESSAGE_SCHEMA, rows)
    window_args = "--window 60 --slide 60 --max-delay 5"
    run(
        "app --source parquet --option path=@/feed --history @/past.csv --symbol A "
        f"--checkpoint @/checkpoint --store @/store --once {window_args}"
    )
    avg_return_row = (timestamp_at(60), "avgCloseReturn", 0.2)
    assert_rows_equal(
        read_close_fields(spark, tmp_path / "store"),
        [(timestamp_at(60), "close", 0.3), avg_return_row],
    )

    run(f"correct --messages @/feed --store @/store {window_args}")
    run("compact --store @/store --keep-dates 1")
    assert_rows_equal(
        read_close_fields(spark, tmp_path / "store"),
        [(timestamp_at(60), "close", 1.0), avg_return_row],
    )

    run(
        f"correct --messages @/feed --store @/store --history @/past.csv --symbol A {window_args}"
    )
    corrected_rows = [
        (timestamp_at(60), "close", 1.0),
        (timestamp_at(60), "avgCloseReturn", 0.55),
    ]
    assert_rows_equal(read_close_fields(spark, tmp_path / "store"), corrected_rows)


def test_replaying_recorded_feed_writes_each_point_exactly_once(spark, run, tmp_path):
    symbols = [f"S{i}" for i in range(40)]
    (tmp_path / "feed").mkdir()
    # Each symbol's price rises within one second. Symbol A has far out-of-order ticks and a duplicate.
    second_lines = [
        *(payload(5, 110, symbol=name) for name in symbols),
        payload(-994, 120),
        b"junk",
    ]
    first_lines = [
        *[payload(9995)] * 2,
        *(payload(5, symbol=name) for name in symbols),
        payload(-995),
    ]
    for file_name, lines in (("2.txt", second_lines), ("1.txt", first_lines)):
        (tmp_path / "feed" / file_name).write_bytes(b"\n".join(lines))
    for _ in range(2):
        run(
            "app --source text --option path=@/feed --history @/past.csv --symbol A "
            "--store @/store --checkpoint @/checkpoint --once"
        )
    expected = [
        (timestamp_at(15), "close", 0.1),
        (timestamp_at(15), "avgCloseReturn", 0.1),
    ] * len(symbols)
    expected += [
        (timestamp_at(-985), "close", 0.2),
        (timestamp_at(-985), "avgCloseReturn", 0.15),
    ]
    expected += [
        (timestamp_at(10_005), "close", 0.0),
        (timestamp_at(10_005), "avgCloseReturn", 0.1),
    ]
    assert_rows_equal(read_close_fields(spark, tmp_path / "store"), expected)
    assert (
        PointStore(spark, str(tmp_path / "store"))
        .values()
        .filter("n_writes > 1")
        .isEmpty()
    )


def test_app_supports_string_ids_with_arrival_clock(spark, run, table, tmp_path):
    rows = [
        (f"m-{price}", timestamp_at(7), payload(price=price, timestamp="?"))
        for price in range(10, 41)
    ]
    table("feed", "name string, sent timestamp, body binary", rows * 2)
    run(
        "app --source parquet --option path=@/feed --arrival-clock --history @/past.csv "
        "--schema `name`string,`sent`timestamp,`body`binary "
        "--payload-column body --id-column name --time-column sent "
        "--symbol A --store @/store --closing-table @/closing --checkpoint @/checkpoint --once"
    )
    closing_df = spark.read.parquet(str(tmp_path / "closing"))
    assert_rows_equal(
        closing_df.select("session_end", "last_close_return", "n_close"),
        [(timestamp_at(7), 3.0, 2)],
    )


def test_strict_history_fails_startup_on_non_numeric_return(run, table):
    table("feed", schemas.MESSAGE_SCHEMA, [])
    with pytest.raises(PySparkException, match="non-numeric return"):
        run(
            "app --source parquet --option path=@/feed --history @/past.csv --strict-history "
            "--store @/store --checkpoint @/checkpoint --once"
        )


def test_live_ticks_are_archived_once_and_then_backfilled(spark, run, table, tmp_path):
    table(
        "recorded", schemas.ARCHIVED_TICK_SCHEMA, [make_archived_tick(7, 5, 10.0)] * 2
    )
    live_messages = [
        make_message(7, 6, 13, id="b"),
        make_message(8, 6, 99, id="a", delay=999),
    ]
    for rows in (live_messages, [*live_messages, make_message(9, 500)]):
        table("feed", schemas.MESSAGE_SCHEMA, rows * 2)
        run("archive --messages @/feed --archive @/archive --start-from @/recorded")
    ids_df = spark.read.parquet(str(tmp_path / "archive")).select(
        "origin", "source_id", "tick_id"
    )
    assert_rows_equal(
        ids_df, [("archive", 7, 7), ("feed", 8, 8), ("feed", 7, 9), ("feed", 9, 10)]
    )

    run("backfill --archive @/archive --store @/store")
    assert_rows_equal(
        read_close_fields(spark, tmp_path / "store"), [(timestamp_at(15), "close", 0.3)]
    )


# One symbol that gains 30% in the window ending at second 15, then ticks again two minutes later.
SHORT_FEED = [make_message(1, 5, 10), make_message(2, 6, 13), make_message(3, 126, 13)]
SHORT_FEED_ARGS = (
    "--source parquet --option path=@/feed --checkpoint @/state --output @/out --once"
)

# Maps each job to an output column and its expected values for SHORT_FEED.
EXPECTED_STREAM_OUTPUTS = {
    "minute-bars": ("n_ticks", [2, 1]),
    "latest-quotes": ("last.close", [13.0]),
    "rolling-metrics": ("avg_close_return", [0.3, 0.3]),
    "market-breadth": ("n_up", [1]),
    "top-movers": ("close_return", [0.3]),
    "decayed-volatility": ("decayed_vol", [0.3]),
    "feed-health": ("n_timely", [2, 1]),
    "feed-delays": ("delay_seconds", [1.0, 1.0, 1.0]),
    "feed-gaps": ("gap_seconds", [120.0]),
}


@pytest.mark.parametrize("job", JOB_STARTERS)
def test_watch_job_writes_expected_output(spark, run, table, tmp_path, job):
    table("feed", schemas.MESSAGE_SCHEMA, SHORT_FEED)
    run(f"watch {job} {SHORT_FEED_ARGS}")
    column, expected_values = EXPECTED_STREAM_OUTPUTS[job]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select(column), zip(expected_values)
    )


def test_alerts_use_history_as_baseline(spark, run, table, tmp_path):
    table("feed", schemas.MESSAGE_SCHEMA, SHORT_FEED)
    (tmp_path / "calm.csv").write_text("open,close\n0,-0.1\n0,0\n0,0.1\n")
    run(f"alerts --history @/calm.csv --symbol A --deviations 2.5 {SHORT_FEED_ARGS}")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        [("A", timestamp_at(15), 0.3, 0.0, 0.1, 3.0)],
    )


def test_backfill_writes_return_and_metric_series(spark, run, table, tmp_path):
    table(
        "archive",
        schemas.ARCHIVED_TICK_SCHEMA,
        [make_archived_tick(1, 5, 10.0), make_archived_tick(2, 6, 13.0)],
    )
    run("backfill --archive @/archive --history @/past.csv --symbol A --store @/store")
    expected = [
        (timestamp_at(15), "close", 0.3),
        (timestamp_at(15), "avgCloseReturn", 0.2),
    ]
    assert_rows_equal(read_close_fields(spark, tmp_path / "store"), expected)

    run("reconcile --archive @/archive --store @/store --output @/report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_rows_equal(
        report_df, [("time_seriesA", timestamp_at(15).date(), 1, 0, 0, 0, 0)]
    )


def test_load_history_writes_valid_and_rejected_rows(spark, run, tmp_path):
    run(
        "load-history --history @/past.csv --symbol A --output @/kept --rejects @/rejects"
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "kept")), [("A", 0.1, 0.1, None)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejects")).select("line_no"), [(3,)]
    )


def test_merges_daily_loads_and_exports_line_protocol(spark, run, table, tmp_path):
    table(
        "loads",
        schemas.DAILY_RETURN_SCHEMA,
        [(1, "A", date_at(0), 0.1, 0.2, timestamp_at(0))],
    )
    run("merge-daily --loads @/loads --table @/daily")
    assert DailyReturnTable(spark, str(tmp_path / "daily")).read().count() == 1

    table(
        "writes",
        schemas.POINT_WRITE_SCHEMA,
        [(4, "m", "t", timestamp_at(0), [("v", 1.0)])],
    )
    run("export --writes @/writes --output @/lines")
    (part_file,) = (tmp_path / "lines").glob("batch=0/part-*")
    assert part_file.read_text() == "m,tag=t v=1.0 1709717400000000000\n"


def test_query_writes_result_to_output_path(spark, run, table, tmp_path):
    ticks = [make_archived_tick(1, 5, 10.0), make_archived_tick(2, 6, 13.0)]
    table("tick_archive.parquet", schemas.ARCHIVED_TICK_SCHEMA, ticks)
    run("query window_returns --data-dir @ --output @/result")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select("close_return"), [(0.3,)]
    )


def test_deliver_requires_server_url(run):
    with pytest.raises(SystemExit, match="spark.tickfold.server.url"):
        run("deliver --store @/store")


def test_list_prints_query_names(capsys):
    main(["list"])
    assert "window_returns" in capsys.readouterr().out.split()


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"- `{name}`: " not in readme] == []
