"""The market streaming application, and standalone jobs for its components."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickfold.operators.messages import filter_valid_ticks
from tickfold.operators.points import (
    PRICE_TAG,
    to_metrics_points,
    to_price_points,
    to_return_points,
)
from tickfold.sources.history_files import load_history
from tickfold.storage.batch_table import BatchTable
from tickfold.storage.point_server import POINTS_PER_WRITE
from tickfold.storage.point_store import PointStore
from tickfold.streaming.feed import (
    DEFAULT_RULES,
    LIVE_RETURN_SCHEMA,
    FeedRules,
    all_windows,
    live_returns,
)
from tickfold.streaming.intake import MessageIngestor
from tickfold.streaming.runner import BatchHandler, QueryRunner
from tickfold.streaming.sessions import SESSION_GAP_SECONDS, SessionCloseWriter
from tickfold.streaming.statistics import STATISTICS_FIELDS, RunningStatistics

PREVIEW_ROWS = 10

RETURN_WITH_STATISTICS_SCHEMA = f"{LIVE_RETURN_SCHEMA}, {STATISTICS_FIELDS}"


class PointSink(Protocol):
    """A sink such as `PointStore` or `PointServer`. Writes must have upsert semantics."""

    def write(self, points: DataFrame) -> object: ...


def start_market_app(
    messages: DataFrame,
    history_path: str,
    store: str | PointSink,
    runner: QueryRunner,
    *,
    rules: FeedRules = DEFAULT_RULES,
    history_symbol: str | None = None,
    strict_history: bool = False,
    side_path: str | None = None,
    returns_path: str | None = None,
    closing_path: str | None = None,
    preview_rows: int = PREVIEW_ROWS,
) -> list[StreamingQuery]:
    """Stream `messages` into two point series per symbol: returns and running statistics.

    The statistics cover the CSV history at `history_path` and every return so far. With
    `strict_history`, a non-numeric return in that history fails startup. `store` is a point store
    path or any `PointSink`. The first `preview_rows` messages and statistics points of each batch
    are printed. Up to three tables are written in addition to the points:

    - `side_path` (default: in the checkpoint directory): messages excluded from all windows;
    - `returns_path` (optional): every return, with `RETURN_WITH_STATISTICS_SCHEMA`;
    - `closing_path` (optional): session closes, with `sessions.SESSION_CLOSE_SCHEMA`. Requires
      `rules.arrival_clock`.
    """
    if closing_path and not rules.arrival_clock:
        raise ValueError("sessions are closed on the arrival clock only")
    spark = messages.sparkSession
    sink = (
        PointStore(spark, store, POINTS_PER_WRITE) if isinstance(store, str) else store
    )
    returns_table = returns_path and BatchTable(
        spark, returns_path, RETURN_WITH_STATISTICS_SCHEMA
    )
    statistics = RunningStatistics(spark, runner)
    statistics.start_from(
        lambda: load_history(spark, history_path, history_symbol, strict_history)
    )

    def write_batch(returns_df: DataFrame, batch_id: int) -> DataFrame:
        stats_df = statistics.advance(returns_df, batch_id)
        if returns_table:
            returns_table.append(stats_df.drop("as_of", "last_seen"), batch_id)
        sink.write(to_return_points(stats_df).unionByName(to_metrics_points(stats_df)))
        if preview_rows:
            to_metrics_points(stats_df).show(preview_rows, truncate=False)
        return stats_df

    ingestor = MessageIngestor(messages, runner, rules, side_path, preview_rows)
    if not closing_path:
        return _start_return_stream(
            ingestor, write_batch, count_ticks=bool(returns_table)
        )
    session_writer = SessionCloseWriter(spark, closing_path, runner)

    def write_batch_and_close_sessions(windows_df: DataFrame, batch_id: int) -> None:
        returns_df = windows_df.filter("is_return")
        if rules.window.length <= SESSION_GAP_SECONDS:
            # The session writer does not need this column here; dropping it narrows the rows
            # sorted for the statistics.
            returns_df = returns_df.drop("last_seen")
        session_writer.advance(windows_df, write_batch(returns_df, batch_id), batch_id)

    def start_queries(df: DataFrame) -> list[StreamingQuery]:
        windows_df = all_windows(df, rules, count_ticks=bool(returns_table))
        return [
            runner.for_each_result(
                "returns", windows_df, write_batch_and_close_sessions
            )
        ]

    return ingestor.start(start_queries, reach_seconds=SESSION_GAP_SECONDS + 1)


def start_return_points(
    ingestor: MessageIngestor, sink: PointSink, table: BatchTable
) -> list[StreamingQuery]:
    """Write live returns to `sink` as points, and to `table` as `LIVE_RETURN_SCHEMA` rows."""

    def write_batch(returns_df: DataFrame, batch_id: int) -> None:
        table.append(returns_df, batch_id)
        sink.write(to_return_points(returns_df))

    return _start_return_stream(ingestor, write_batch, count_ticks=True)


def start_historical_metrics(
    ingestor: MessageIngestor, history_path: str, sink: PointSink, table: BatchTable
) -> list[StreamingQuery]:
    """Write each return's statistics to `sink` and to `table` (`RETURN_WITH_STATISTICS_SCHEMA`)."""
    statistics = RunningStatistics(ingestor.spark, ingestor.runner)
    statistics.start_from(lambda: load_history(ingestor.spark, history_path))

    def write_batch(returns_df: DataFrame, batch_id: int) -> None:
        stats_df = statistics.advance(returns_df, batch_id)
        table.append(stats_df.drop("as_of"), batch_id)
        sink.write(to_metrics_points(stats_df))

    return _start_return_stream(ingestor, write_batch, count_ticks=False)


def start_price_points(
    messages: DataFrame, store: PointStore, runner: QueryRunner, tag: str = PRICE_TAG
) -> list[StreamingQuery]:
    """Write the raw prices of every valid tick, including late ones, to `store`.

    The store deduplicates ticks with the same point key, so the query is stateless.
    """
    points = to_price_points(filter_valid_ticks(messages), tag)
    return [
        runner.for_each_batch(
            "prices", points, lambda batch_df, _: store.write_ticks(batch_df)
        )
    ]


def _start_return_stream(
    ingestor: MessageIngestor, handler: BatchHandler, count_ticks: bool
) -> list[StreamingQuery]:
    def start_queries(df: DataFrame) -> list[StreamingQuery]:
        returns_df = live_returns(df, ingestor.rules, count_ticks).drop("window")
        return [ingestor.runner.for_each_result("returns", returns_df, handler)]

    return ingestor.start(start_queries)
