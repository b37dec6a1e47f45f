"""Tests for reading, writing, extending and summarising the history. Malformed lines are synthetic."""

import gzip
from statistics import mean, stdev

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.building import make_archived_tick, timestamp_at, make_history_lines, make_df
from tests.comparing import assert_rows_equal, assert_tables_equal, collect_rows
from tickfold.jobs.history import HistoryTable
from tickfold.operators import history, metrics
from tickfold.operators.archive import window_returns
from tickfold.operators.drift import history_drift
from tickfold.schemas import ARCHIVED_TICK_SCHEMA, HISTORY_LINE_SCHEMA
from tickfold.session import overriding
from tickfold.sources.history_files import (
    load_history,
    read_history_lines,
    write_history,
    write_history_lines,
)

PARSED_SCHEMA = (
    "symbol string, open_return double, close_return double, row_index bigint"
)
RETURNS_SCHEMA = (
    "symbol string, window_end timestamp, open_return double, close_return double"
)

LINES = [
    "  ",
    "first,second,index",
    "0.01,0.02,1",
    ",0.03,2",
    "",
    '"-0.02", -1e-2 ,"x,y"',
    "0.4,0.5",
    "0.5,0.6,3,",
    "NaN,0.1,4",
    "first,second,index",
    "0.01,0.02,1",
]
VALID_ROWS = [(0.01, 0.02, 1), (0.0, 0.03, 2), (-0.02, -0.01, None), (0.01, 0.02, 1)]


def write_file(path, lines, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(line_end.join(lines).encode())
    return str(path)


def make_lines_with_headers(spark, rows):
    return history.join_headers(make_df(spark, HISTORY_LINE_SCHEMA, rows))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_file(tmp_path / "A B+" / "wide.csv", LINES, "\r\n")
    write_file(tmp_path / "A B+" / "narrow.csv", ["1,2", "3,4", "5,6,7"])
    (tmp_path / "symbol=C" / "2024").mkdir(parents=True)
    (tmp_path / "symbol=C" / "2024" / "x.csv.gz").write_bytes(
        gzip.compress(b"a,b\n8,9\n")
    )
    expected = [
        *(("A B+", *row) for row in VALID_ROWS),
        ("A B+", 3.0, 4.0, None),
        ("C", 8.0, 9.0, None),
    ]
    assert_rows_equal(load_history(spark, str(tmp_path)), expected)


def test_loads_single_file_with_explicit_symbol_and_empty_cells_as_null(
    spark, tmp_path
):
    path = write_file(tmp_path / "returns.csv", ["a,b", ",1"])
    assert_rows_equal(
        load_history(spark, path, "X", empty_as=None), [("X", None, 1.0, None)]
    )


def test_strict_mode_raises_on_bad_number_but_skips_wrong_field_counts(spark, tmp_path):
    bad_field_count_path = write_file(tmp_path / "A" / "a.csv", LINES[:8])
    assert load_history(spark, bad_field_count_path, strict=True).count() == 3
    with pytest.raises(
        PySparkException, match="non-numeric return in B, b.csv, line 9"
    ):
        load_history(
            spark, write_file(tmp_path / "B" / "b.csv", LINES[:9]), strict=True
        ).count()


def test_line_numbers_are_stable_when_partition_size_changes(spark, tmp_path):
    lines = [""] * 300 + ["0,0,0"] + [f"1,2,{line_no}" for line_no in range(302, 900)]
    path = write_file(tmp_path / "A" / "long.csv", lines)
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        lines_df = read_history_lines(spark, path)
    assert_rows_equal(lines_df.select("line_no", "line"), enumerate(lines, start=1))
    indexes_df = history.parse_history(lines_df).select("row_index")
    assert_rows_equal(indexes_df, zip(range(302, 900)))


def test_lines_written_as_csv_parse_same_as_source_table(spark, tmp_path):
    symbols = ["A", "a", "", "..", "é/ %2F=+", "_hidden", "007"]
    rows = [
        row for symbol in symbols for row in make_history_lines(symbol, "x.csv", LINES)
    ]
    rows += make_history_lines(
        "A", "y.csv", ["", "", "", "", "", "1,2", "3,4", "5,6", "7,8"]
    )
    rows += make_history_lines(
        "A", "z.csv", ["1,2", "1,2", "3,4\r5,6", "7,8\r", "1,2", "9,9\r"]
    )
    write_history_lines(
        make_df(spark, HISTORY_LINE_SCHEMA, rows),
        str(tmp_path / "csv"),
        bytes_per_file=40,
    )
    assert len(list((tmp_path / "csv").glob("symbol=*"))) == len(symbols)
    loaded_df = load_history(spark, str(tmp_path / "csv"))
    assert_tables_equal(
        loaded_df, history.parse_history(make_lines_with_headers(spark, rows))
    )


def test_history_round_trips_without_rejects(spark, tmp_path):
    rows = [("A,é", None, None, 0), ("A,é", 1e-7, -1 / 3, 1), ("B", 1e22, None, 0)]
    write_history(make_df(spark, PARSED_SCHEMA, rows), str(tmp_path / "csv"))
    headers = {
        path.read_text().splitlines()[0] for path in (tmp_path / "csv").glob("*/*.csv")
    }
    assert headers == {"openReturn,closeReturn,index"}
    lines_df = read_history_lines(spark, str(tmp_path / "csv"))
    assert history.get_rejected_lines(lines_df).isEmpty()
    loaded_rows = collect_rows(history.parse_history(lines_df, empty_as=None))
    assert sorted(loaded_rows, key=str) == sorted(rows, key=str)


def test_rejects_and_audit_account_for_every_line(spark):
    lines_df = make_lines_with_headers(
        spark,
        make_history_lines("A", "a", LINES)
        + make_history_lines("A", "b", ["only,header"]),
    )
    rejected_df = history.get_rejected_lines(lines_df).select(
        "line_no", "reason", "n_fields"
    )
    expected = [(7, "field_count", 2), (8, "field_count", 4)]
    expected += [(9, "bad_number", 3), (10, "bad_number", 3)]
    assert_rows_equal(rejected_df, expected)
    assert_rows_equal(
        history.audit_folders(lines_df), [("A", 2, 1, 4, 2, 2, 1, 1, False)]
    )


def test_number_newest_first_sorts_null_indexes_last(spark):
    lines_df = make_lines_with_headers(
        spark,
        make_history_lines("A", "a", LINES)
        + make_history_lines("A", "b", ["x,y,z", "0,0,1"]),
    )
    numbered_df = history.number_newest_first(lines_df, rows_per_range=2)
    positions_df = numbered_df.select("position", "file_name", "line_no")
    assert_rows_equal(
        positions_df, [(1, "a", 4), (2, "b", 2), (3, "a", 11), (4, "a", 3), (5, "a", 6)]
    )


def test_extending_history_is_idempotent(spark, tmp_path):
    history_df = make_df(spark, PARSED_SCHEMA, [("A", 0.1, 0.2, None)] * 2)
    ticks = [
        make_archived_tick(1, 5, 10.0),
        make_archived_tick(2, 6, 11.0),
        make_archived_tick(3, 25, 0.0),
        make_archived_tick(4, 26, 1.0),
    ]
    table = HistoryTable(spark, str(tmp_path))
    for n_ticks in (2, 4, 4):
        table.start_from(history_df)
        table.extend(
            window_returns(make_df(spark, ARCHIVED_TICK_SCHEMA, ticks[:n_ticks]))
        )
    window_rows = [
        ("A", "window", 0.1, 0.1, timestamp_at(15), 2),
        ("A", "window", None, None, timestamp_at(35), 4),
    ]
    assert_rows_equal(
        table.read(), [("A", "history", 0.1, 0.2, None, None)] * 2 + window_rows
    )


def test_pooled_metrics_always_have_three_scopes(spark):
    extended_df = metrics.history_to_extended(
        make_df(spark, PARSED_SCHEMA, [("A", 1.0, 2.0, 0), ("B", 3.0, 2.0, 0)])
    )
    pooled_stats = (2, 2, 2.0, 2.0, 2**0.5, 0.0, 2**0.5, None)
    expected = [
        ("history", *pooled_stats),
        ("window", 0, 0, *[None] * 6),
        ("all", *pooled_stats),
    ]
    assert_rows_equal(metrics.compute_pooled_metrics(extended_df), expected)


def test_running_metrics_accumulate_across_hours_without_precision_loss(spark):
    rng = np.random.default_rng(0)
    history_returns = list(1000 + rng.normal(size=5))
    window_returns = list(1000 + rng.normal(size=30))
    window_returns[0] = window_returns[7] = window_returns[8] = None
    window_ends = [timestamp_at(i * 1000) for i in range(len(window_returns))]
    running_df = metrics.compute_running_metrics(
        make_df(
            spark, PARSED_SCHEMA, [("A", 0.1, value, None) for value in history_returns]
        ),
        make_df(
            spark,
            RETURNS_SCHEMA,
            [("A", end, 0.1, value) for end, value in zip(window_ends, window_returns)],
        ),
    )
    expected = []
    for n_windows, end in enumerate(window_ends, start=1):
        values = [
            value
            for value in history_returns + window_returns[:n_windows]
            if value is not None
        ]
        z_scores = (values - np.mean(values)) / np.std(values)
        shape_stats = np.mean(z_scores**3), np.mean(z_scores**4) - 3
        expected.append(
            (end, len(values), None, mean(values), stdev(values), *shape_stats)
        )
    columns = (
        "avg_close_return",
        "std_close_return",
        "skewness_close",
        "kurtosis_close",
    )
    assert_rows_equal(
        running_df.select("as_of", "n_close", "volatility_open", *columns), expected
    )


def test_drift_groups_tied_values(spark):
    history_returns = [-0.0, 0.0, 1.0, 1.0, 2.0]
    window_returns = [0.0, 1.0, 3.0, 4.0]
    rows = [("A", "history", value) for value in history_returns] + [
        ("A", "window", value) for value in window_returns
    ]
    rows += [("A", "window", None), ("B", "history", 1.0), ("B", "history", 2.0)]
    extended_df = make_df(
        spark, "symbol string, origin string, close_return double", rows
    )
    expected = [("A", 5, 4, 1.2, stdev(window_returns) / stdev(history_returns), 0.5)]
    assert_rows_equal(history_drift(extended_df, rows_per_range=2), expected)
