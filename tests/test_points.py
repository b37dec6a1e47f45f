"""Test line protocol encoding, the point store, exports and delivery to a database."""

import shutil
import uuid
from dataclasses import replace
from math import nan
from pathlib import Path
from urllib.error import HTTPError, URLError

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, create_map, lit, timestamp_seconds

from tests.building import make_archived_tick, timestamp_at, make_df
from tests.comparing import assert_rows_equal, assert_tables_equal
from tickfold.functions.clock import DAY
from tickfold.jobs.points import backfill_returns, export_lines, reconcile_returns
from tickfold.operators.points import downsample, encode_point_line
from tickfold.schemas import ARCHIVED_TICK_SCHEMA, POINT_SCHEMA, POINT_WRITE_SCHEMA
from tickfold.session import overriding
from tickfold.storage.batch_table import BatchTable
from tickfold.storage.files import Location
from tickfold.storage.point_server import PointServer
from tickfold.storage.point_store import PointStore


def points(spark, **fields):
    return make_df(spark, POINT_SCHEMA, [("m", "t", timestamp_at(0), fields)])


def make_points_df(spark, count):
    ids_df = spark.range(count, numPartitions=1)
    return ids_df.select(
        lit("m").alias("measurement"),
        lit("").alias("tag"),
        timestamp_seconds("id").alias("point_time"),
        create_map(lit("v"), lit(1.0)).alias("fields"),
    )


def make_write_log_df(spark, *writes):
    rows = [
        (write_id, "m", None, timestamp_at(0), fields) for write_id, fields in writes
    ]
    return make_df(spark, POINT_WRITE_SCHEMA, rows)


def test_line_encoding_escapes_names_sorts_fields_and_omits_nulls(spark):
    rows = [
        (
            "time series,A=",
            "a b=c,d",
            timestamp_at(0.000001),
            {"z": 1.5, "close": None, "a b": 3.0},
        ),
        ("m", "", timestamp_at(0), {"v": 1e-9}),
        ("m", "t", timestamp_at(0), {"v": None}),
    ]
    expected = [
        (r"time\ series\,A=,tag=a\ b\=c\,d a\ b=3.0,z=1.5 1709717400000001000",),
        ("m v=1.0E-9 1709717400000000000",),
        (None,),
    ]
    assert_rows_equal(
        make_df(spark, POINT_SCHEMA, rows).select(encode_point_line()), expected
    )


def test_null_deletes_field_on_write_but_not_on_merge(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    store.write(points(spark, a=1.0, b=1.0, c=1.0))
    store.write(points(spark, a=None))
    store.merge(points(spark, b=None, c=2.0))
    assert_rows_equal(store.values().select("field", "value"), [("b", 1.0), ("c", 2.0)])
    assert_rows_equal(
        store.columns("a", "b", "c", "d").select(*"abcd"), [(None, 1.0, 2.0, None)]
    )


def test_apply_log_is_idempotent_and_resolves_conflicts_by_write_id(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    later_write = (7, [("a", 2.0), ("a", 3.0), ("a", nan), ("b", None)])
    store.apply_log(make_write_log_df(spark, later_write, later_write))
    store.apply_log(
        make_write_log_df(spark, (5, [("a", 1.0), ("b", 1.0)]), later_write, (9, None))
    )
    expected = [
        ("m", "", timestamp_at(0), "a", 3.0, 7, 2),
        ("m", "", timestamp_at(0), "b", 1.0, 5, 1),
    ]
    assert_rows_equal(store.values(), expected)


def test_compaction_preserves_values_and_conflict_resolution(spark, tmp_path):
    baseline_store, compacted_store = (
        PointStore(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    for store in (baseline_store, compacted_store):
        store.apply_log(
            make_write_log_df(
                spark, (1, [("a", 1.0)]), (4, [("a", 4.0)]), (2, [("b", 2.0)])
            )
        )
    compacted_store.maintain()
    assert spark.read.parquet(str(tmp_path / "new")).count() == 2
    for store in (baseline_store, compacted_store):
        store.apply_log(make_write_log_df(spark, (3, [("a", 3.0), ("b", 3.0)])))
    assert_tables_equal(
        compacted_store.values().drop("n_writes"),
        baseline_store.values().drop("n_writes"),
    )


def make_three_day_store(spark, path):
    """Create a store with one point on each of three days, each written twice."""
    store = PointStore(spark, str(path))
    for value in (1.0, 2.0):
        store.write(
            make_df(
                spark,
                POINT_SCHEMA,
                [("m", "t", timestamp_at(n * DAY), {"v": value}) for n in range(3)],
            )
        )
    return store


def list_parquet_files(path):
    return {file.relative_to(path) for file in path.rglob("*.parquet")}


def test_single_date_read_prunes_other_partitions(spark, tmp_path):
    values_df = (
        make_three_day_store(spark, tmp_path).on(timestamp_at(DAY).date()).values()
    )
    assert_rows_equal(
        values_df.select("point_time", "value"), [(timestamp_at(DAY), 2.0)]
    )
    assert all("2024-03-07" in file for file in values_df.inputFiles())


def test_maintenance_expires_old_partitions_and_skips_unchanged_ones(spark, tmp_path):
    store = make_three_day_store(spark, tmp_path)
    store.write(
        make_df(spark, POINT_SCHEMA, [("m", "t", timestamp_at(9 * DAY), {"v": None})])
    )
    expected_compacted = [
        (timestamp_at(day * DAY).date(), "compacted", 2, 1, 0, 1, 1) for day in (1, 2)
    ]
    report_df = store.maintain(keep_dates=2).drop("measurement", "tag")
    assert_rows_equal(
        report_df,
        [(timestamp_at(0).date(), "expired", 2, 1, 1, 0, 0), *expected_compacted],
    )
    files_before = list_parquet_files(tmp_path)
    assert len(files_before) == 3 and not any(tmp_path.glob("point_date=2024-03-06/*"))

    store.write(
        make_df(spark, POINT_SCHEMA, [("m", "t", timestamp_at(DAY), {"v": 3.0})])
    )
    assert_rows_equal(
        store.maintain().select("point_date"), [(timestamp_at(DAY).date(),)]
    )
    assert [file.parts[0] for file in files_before - list_parquet_files(tmp_path)] == [
        "point_date=2024-03-07"
    ]
    assert_rows_equal(
        store.values().select("point_time", "value"),
        [(timestamp_at(DAY), 3.0), (timestamp_at(2 * DAY), 2.0)],
    )


def test_maintenance_does_not_delete_files_written_by_another_process(spark, tmp_path):
    make_three_day_store(spark, tmp_path / "own")
    external_path = Path(shutil.copytree(tmp_path / "own", tmp_path / "foreign"))
    store = PointStore(spark, str(external_path))
    files_before = list_parquet_files(external_path)
    for _ in range(2):
        store.maintain(keep_dates=1)
        assert_rows_equal(
            store.values().select("point_time", "value", "n_writes"),
            [(timestamp_at(2 * DAY), 2.0, 1)],
        )
    assert files_before < list_parquet_files(external_path)
    assert set(store.obsolete_folders()) == {
        str(external_path / file.parent) for file in files_before
    }


def test_interrupted_maintenance_can_be_retried(spark, tmp_path, monkeypatch):
    def raise_disk_error(_):
        raise OSError("disk lost")

    store = make_three_day_store(spark, tmp_path)
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="disk lost"):
        patcher.setattr(Location, "remove_if_own", raise_disk_error)
        store.maintain()
    assert_rows_equal(store.values().select("value"), [(2.0,)] * 3)
    store.maintain()
    assert_rows_equal(store.values().select("value", "n_writes"), [(2.0, 1)] * 3)
    assert store.obsolete_folders() == []


def test_backfill_is_idempotent(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    stale_writes = [
        (
            1,
            "time_seriesA",
            "return",
            timestamp_at(15),
            [("close", 9.0), ("volume", 9.0)],
        )
    ]
    store.apply_log(make_df(spark, POINT_WRITE_SCHEMA, stale_writes))
    ticks_df = make_df(
        spark,
        ARCHIVED_TICK_SCHEMA,
        [make_archived_tick(1, 5, 10.0), make_archived_tick(2, 6, 15.0, volume=None)],
    )

    report_columns = ("field", "value", "previous_value", "action")
    expected_inserts = [
        (field, 0.5, None, "inserted") for field in ("open", "high", "low")
    ]
    first_run_df = backfill_returns(ticks_df, store).select(*report_columns)
    assert_rows_equal(
        first_run_df,
        [
            *expected_inserts,
            ("close", 0.5, 9.0, "updated"),
            ("volume", 9.0, 9.0, "kept"),
        ],
    )
    second_run_df = backfill_returns(ticks_df, store)
    assert second_run_df.filter(
        "value != previous_value OR action = 'inserted'"
    ).isEmpty()
    assert_rows_equal(
        reconcile_returns(ticks_df, store),
        [("time_seriesA", timestamp_at(0).date(), 1, 0, 0, 0, 1)],
    )


def test_reconciliation_distinguishes_stale_missing_and_unexpected_points(
    spark, tmp_path
):
    def make_archive_df(last_prices):
        rows = [
            make_archived_tick(start, start + 5, 10.0, volume=None)
            for start in last_prices
        ]
        rows += [
            make_archived_tick(-start, start + 6, price)
            for start, price in last_prices.items()
        ]
        return make_df(spark, ARCHIVED_TICK_SCHEMA, rows)

    store = PointStore(spark, str(tmp_path))
    backfill_returns(make_archive_df({10: 11.0, 20: 12.0, 30: 13.0}), store)
    report_df = reconcile_returns(
        make_archive_df({10: 11.0, 20: 9.0, 40: 9.0, 50: 9.0}), store
    )
    assert_rows_equal(
        report_df, [("time_seriesA", timestamp_at(0).date(), 1, 1, 2, 1, 0)]
    )


def test_store_respects_points_per_write_limit(spark, tmp_path):
    PointStore(spark, str(tmp_path), points_per_write=1000).write(
        make_points_df(spark, 2500)
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert row_counts == [1000, 1000, 500]


def test_hourly_downsampling_takes_last_value_by_timestamp(spark):
    schema = "measurement string, tag string, field string, point_time timestamp, value double"
    values = {5: 2.0, 0: 6.0, 1800: 1.0}
    rows = [
        ("m", "", "v", timestamp_at(second), value) for second, value in values.items()
    ]
    expected = [
        (timestamp_at(-1800), 2, 2.0, 6.0, 4.0, 2.0),
        (timestamp_at(1800), 1, 1.0, 1.0, 1.0, 1.0),
    ]
    hourly_df = downsample(make_df(spark, schema, rows))
    assert_rows_equal(hourly_df.drop("measurement", "tag", "field"), expected)


def test_export_deduplicates_writes_and_limits_file_size(spark, tmp_path):
    writes = [(write_id, [("v", float(write_id))]) for write_id in range(8)]
    for num_writes in (5, 5, 8):
        export_lines(
            make_write_log_df(spark, *writes[:num_writes], writes[0]),
            str(tmp_path),
            points_per_file=2,
        )
    lines_by_file = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("batch=*/part-*"))
    ]
    assert max(map(len, lines_by_file)) == 2
    assert sum(lines_by_file, []) == [
        f"m v={write_id}.0 1709717400000000000" for write_id in range(8)
    ]


def test_export_includes_late_writes_and_resumes_after_interruption(spark, tmp_path):
    writes = {write_id: (write_id, [("v", float(write_id))]) for write_id in (1, 2, 3)}
    export_lines(
        make_write_log_df(spark, writes[1], writes[3]), str(tmp_path / "whole")
    )
    shutil.copytree(tmp_path / "whole" / "_exported", tmp_path / "broken" / "_exported")
    for export_dir in (tmp_path / "whole", tmp_path / "broken"):
        invalid_write = (4, [("line\nbreak", 1.0)])
        assert (
            export_lines(
                make_write_log_df(spark, *writes.values(), invalid_write),
                str(export_dir),
            ).count()
            == 4
        )
        expected = [(f"m v={write_id}.0 1709717400000000000",) for write_id in writes]
        assert_rows_equal(spark.read.text(str(export_dir)).select("value"), expected)


def test_superseded_snapshots_are_removed(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    (tmp_path / "batch=0").mkdir()
    for batch_id in range(1, 9):
        table.append_snapshot(spark.range(batch_id), batch_id)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"batch={n}" for n in (0, 6, 7, 8)
    ]
    assert table.read_snapshot(before=8).count() == 7


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, 3)
    assert table.read().isEmpty()
    table.append(spark.range(2), 3)
    table.append(spark.range(50), 3)
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.read_snapshot(before=3).isEmpty()
    assert table.read_snapshot(before=9).count() == 2


def make_recording_server(output_dir: Path, failures: list[OSError]) -> PointServer:
    """Create a server that saves requests to `output_dir` after raising `failures` in each task."""

    def transport(request, timeout_seconds):
        if failures:
            raise failures.pop()
        request_line = f"{request.method} {request.full_url} {timeout_seconds}\n"
        (output_dir / uuid.uuid4().hex).write_bytes(
            request_line.encode() + request.data
        )

    return PointServer(
        "http://database.invalid/", "a b", backoff_seconds=0, transport=transport
    )


def test_delivery_posts_batches_of_1000_with_retries(spark, tmp_path):
    server = make_recording_server(tmp_path, [TimeoutError(), URLError("refused")])
    receipts_df = server.deliver(make_points_df(spark, 2500)).select(
        "n_points", "status", "attempts"
    )
    assert_rows_equal(
        receipts_df, [(1000, "sent", 3), (1000, "sent", 1), (500, "sent", 1)]
    )

    requests = [path.read_text().splitlines() for path in tmp_path.iterdir()]
    request_lines = {request_line for request_line, *_ in requests}
    assert request_lines == {
        "POST http://database.invalid/write?db=a+b&precision=ns 3.0"
    }
    lines = [line for _, *body in requests for line in body]
    assert sorted(lines) == sorted(
        f"m v=1.0 {second * 10**9}" for second in range(2500)
    )


def test_delivery_quarantines_invalid_points(spark, tmp_path):
    valid_keys = [("a b,c=d", "x =,", "é f"), ("back\\slash", "", "v")]
    invalid_keys = [
        ("A\nB", "", "v"),
        ("m", "\r", "v"),
        ("#m", "", "v"),
        ("", "t", "v"),
    ]
    invalid_keys += [
        ("m\\", "", "v"),
        ("m\\", "t", "v"),
        ("m", "t\\", "v"),
        ("m", "", "v\\"),
    ]
    rows = [
        (measurement, tag, timestamp_at(0), {field: 1.0})
        for measurement, tag, field in valid_keys + invalid_keys
    ]
    rows.append(("m", "", timestamp_at(0).replace(year=9999), {"v": 1.0}))
    (tmp_path / "sent").mkdir()
    server = replace(
        make_recording_server(tmp_path / "sent", []), set_aside_path=f"{tmp_path}/aside"
    )
    assert server.deliver(make_df(spark, POINT_SCHEMA, rows)).agg(
        F.sum("n_points")
    ).first()[0] == len(valid_keys)
    assert spark.read.parquet(f"{tmp_path}/aside").count() == len(invalid_keys) + 1


def test_delivery_fails_on_client_error_or_exhausted_retries(spark, tmp_path):
    def reject_request(request, _):
        (tmp_path / uuid.uuid4().hex).touch()
        raise HTTPError(request.full_url, 400, "Bad Request", None, None)

    unreachable_server = make_recording_server(tmp_path, [TimeoutError("too slow")] * 3)
    with pytest.raises(PythonException, match="too slow"):
        unreachable_server.write(make_points_df(spark, 1))
    with pytest.raises(PythonException, match="Bad Request"):
        replace(unreachable_server, transport=reject_request).write(
            make_points_df(spark, 1)
        )
    assert len(list(tmp_path.iterdir())) == 1


def test_server_reads_session_config_and_omits_token_from_repr(spark):
    # The token is a dummy value for this test.
    settings = {
        "url": "http://database.invalid",
        "timeoutMillis": "50",
        "token": "made-up",
    }
    with overriding(
        spark, {f"spark.tickfold.server.{key}": settings[key] for key in settings}
    ):
        server = PointServer.from_session(spark)
    assert (server.url, server.timeout_millis) == ("http://database.invalid", 50)
    assert server.headers == {"Authorization": "Token made-up"}
    assert "made-up" not in repr(server)
