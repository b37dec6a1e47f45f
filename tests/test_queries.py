"""Test catalog queries on empty input and against reference SQL results or error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tickfold.plans.catalog import discover_queries

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name",
    [
        "market_stream_app",
        "stream_session_close",
        "stream_restated_metrics",
        "archive_live_ticks",
        "compact_point_store",
        "min_variance_portfolio",
        "backfill_historical_metrics",
        "history_drift",
        "tick_returns",
        "merge_daily_returns",
        "export_line_protocol",
        "deliver_points_to_server",
        "correlation_clusters",
        "principal_factor",
        "cluster_symbols",
        "close_return_forecast",
        "tick_direction_model",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert collect_rows(QUERIES[name](spark, empty_dir)) == []


def assert_percentiles(estimates, values_by_group, percentiles, rank_error):
    assert {row[:2] for row in estimates} == {
        (g, p) for g in values_by_group for p in percentiles
    }
    for group, percentile, n, estimate in estimates:
        values = np.array(values_by_group[group])
        assert n == len(values) and values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= n * (percentile / 100 + rank_error) + 1
        assert (values <= estimate).sum() >= n * (percentile / 100 - rank_error) - 1


def test_return_percentiles_are_within_rank_error(spark, data_dir):
    returns_by_symbol = defaultdict(list)
    for tick in run_sql("tick_returns", data_dir).to_pylist():
        if tick["close_return"] is not None:
            returns_by_symbol[tick["symbol"]].append(tick["close_return"])
    estimates = collect_rows(QUERIES["approx_return_quantiles"](spark, data_dir))
    assert_percentiles(estimates, returns_by_symbol, (1, 5, 50, 95, 99), 0.001)


def test_delay_percentiles_are_within_rank_error(spark, data_dir):
    delays_by_hour = defaultdict(list)
    for tick in run_sql("parse_ticks", data_dir).to_pylist():
        hour = tick["published_at"].replace(minute=0, second=0, microsecond=0)
        delays_by_hour[hour].append((tick["published_at"] - tick["ts"]).total_seconds())
    estimates = collect_rows(QUERIES["approx_delay_quantiles"](spark, data_dir))
    assert_percentiles(estimates, delays_by_hour, (50, 95, 99), 0.002)


def test_line_protocol_export_round_trips_values(spark, data_dir):
    exported = QUERIES["export_line_protocol"](spark, data_dir).toArrow()
    expected_parts = run_sql("line_parts", data_dir)
    assert_rows_equal(
        exported.drop_columns("line"),
        collect_rows(expected_parts.drop_columns("pairs")),
    )

    fields_by_write_id = {
        write["write_id"]: write["pairs"] for write in expected_parts.to_pylist()
    }
    for write_id, series_key, _, time_ns, line in collect_rows(exported):
        remainder = line.removeprefix(f"{series_key} ").removesuffix(f" {time_ns}")
        for field in fields_by_write_id[write_id]:
            assert remainder.startswith(f"{field['name']}=")
            raw_value, _, remainder = remainder.removeprefix(
                f"{field['name']}="
            ).partition(",")
            assert float(raw_value) == field["value"]
        assert remainder == ""


def test_delivery_covers_every_return_and_statistics_point_once(spark, data_dir):
    receipts = QUERIES["deliver_points_to_server"](spark, data_dir).collect()
    point_keys = {
        row[:3]
        for row in collect_rows(run_sql("upsert_points", data_dir))
        if row[1] == "return"
    }
    assert sum(receipt.n_points for receipt in receipts) == len(point_keys)
    assert all(
        receipt.n_points <= 1000 and receipt.status == "dry_run" for receipt in receipts
    )
