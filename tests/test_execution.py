"""Tests for the physical plans, memory usage and scratch paths of the core operators."""

import re
import tracemalloc
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tickfold.models.correlation import correlated_peers, correlation_clusters
from tickfold.operators import archive, daily
from tickfold.operators.history import audit_folders, join_headers
from tickfold.operators.messages import parse_ticks
from tickfold.operators.metrics import compute_return_metrics
from tickfold.sources.history_files import load_history
from tickfold.sources.tables import read_table
from tickfold.storage.files import new_scratch_path


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan_text, re.MULTILINE))


def test_payload_is_parsed_once_without_python_udfs(spark, data_dir, plan):
    plan_text = plan(parse_ticks(read_table(spark, data_dir, "tick_messages")))
    assert plan_text.count("from_json(") == 1
    assert "Python" not in plan_text and "routing_key" not in plan_text
    assert count_plan_nodes(plan_text, "Exchange") == 1


def test_window_returns_use_partial_aggregation_before_shuffle(spark, data_dir, plan):
    plan_text = plan(
        archive.window_returns(read_table(spark, data_dir, "tick_archive"))
    )
    assert (
        count_plan_nodes(plan_text, "Scan")
        == count_plan_nodes(plan_text, "Exchange")
        == 1
        and count_plan_nodes(plan_text, "Window") == 0
    )
    assert plan_text.index("partial_min") < plan_text.index("hashpartitioning")
    assert re.search(r"PushedFilters: .*IsNotNull\(symbol\)", plan_text)


def test_return_metrics_use_single_scan_with_column_pruning(spark, data_dir, plan):
    current_df = daily.get_current_returns(read_table(spark, data_dir, "daily_returns"))
    plan_text = plan(compute_return_metrics(current_df, shape=True))
    assert count_plan_nodes(plan_text, "Scan") == 1 and "loaded_at" not in plan_text


def test_audit_parses_each_line_once(spark, data_dir, plan):
    plan_text = plan(
        audit_folders(join_headers(read_table(spark, data_dir, "history_lines")))
    )
    assert plan_text.count("split(") == 1


def test_correlation_tiles_read_blocks_directly_and_shuffle_only_results(
    spark, data_dir, plan
):
    returns_df = daily.get_close_returns(read_table(spark, data_dir, "daily_returns"))
    plan_text = plan(correlated_peers(returns_df))
    assert "returns#" not in plan_text and count_plan_nodes(plan_text, "Exchange") == 1
    assert "Join" not in plan_text and "Cartesian" not in plan_text


@pytest.fixture
def task_memory(spark, monkeypatch):
    """Measure the summed peak memory, in bytes, of a model's Python tasks for a given number of days."""
    total_peak_bytes = spark.sparkContext.accumulator(0)
    dataframe_class = type(spark.range(0))
    original_map_in_pandas = dataframe_class.mapInPandas

    def traced_map_in_pandas(df, func, schema):
        def traced_func(batches):
            batches = list(batches)
            # Run once before tracing so that module imports are not counted as memory usage.
            yield from func(iter(batches))
            tracemalloc.start()
            list(func(iter(batches)))
            total_peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return original_map_in_pandas(df, traced_func, schema)

    def measure_peak_memory(model, days):
        returns_df = spark.range(40 * days).selectExpr(
            "string(id % 40) AS symbol",
            "date_from_unix_date(int(id div 40)) AS trade_date",
            "randn(0) AS close_return",
        )
        total_peak_bytes.value = 0
        assert len({row.symbol for row in model(returns_df).collect()}) == 40
        return total_peak_bytes.value

    monkeypatch.setattr(dataframe_class, "mapInPandas", traced_map_in_pandas)
    return measure_peak_memory


def test_correlated_peers_memory_does_not_scale_with_history_length(task_memory):
    assert task_memory(correlated_peers, 16_000) < 1.5 * task_memory(
        correlated_peers, 2_000
    )


def test_clustering_memory_does_not_scale_with_history_length(task_memory):
    short_history_bytes, long_history_bytes = (
        task_memory(correlation_clusters, days) for days in (2_000, 16_000)
    )
    assert long_history_bytes < 1.5 * short_history_bytes


def test_ranking_scans_daily_returns_once(spark, data_dir):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    returns_df = daily.get_close_returns(
        read_table(spark, data_dir, "daily_returns")
    ).coalesce(1)
    assert daily.rank_by_ratio(
        returns_df.mapInArrow(count_scans, returns_df.schema)
    ).collect()
    assert scan_count.value == 1


def test_default_history_load_scans_files_without_staging(spark, tmp_path, plan):
    (tmp_path / "past.csv").write_text("open,close\n1,2\n")
    plan_text = plan(load_history(spark, str(tmp_path)))
    assert (
        count_plan_nodes(plan_text, "Scan text") == 1
        and "history-lines" not in plan_text
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "x")
