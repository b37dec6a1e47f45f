"""Registry of named streaming jobs, each of which writes one table from a message stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.clock import HOUR, MINUTE
from tickfold.operators.windows import DEFAULT_WINDOW
from tickfold.storage.batch_table import BatchTable
from tickfold.streaming import monitors, signals
from tickfold.streaming.feed import FeedRules, live_minute_bars, live_returns
from tickfold.streaming.intake import MessageIngestor
from tickfold.streaming.quotes import QuoteTable, start_latest_quotes
from tickfold.streaming.runner import QueryRunner

Queries = list[StreamingQuery]

# Takes the message stream and the output table path.
JobStarter = Callable[[DataFrame, str, QueryRunner, FeedRules], Queries]


def _make_message_starter(
    transform: Callable[[DataFrame, FeedRules], DataFrame],
    window_seconds: int,
    on_arrival: bool = False,
) -> JobStarter:
    def start(
        messages: DataFrame, path: str, runner: QueryRunner, rules: FeedRules
    ) -> Queries:
        ingestor = MessageIngestor(
            messages, runner, rules.on_arrival() if on_arrival else rules
        )
        return ingestor.start(
            lambda df: [runner.to_table("results", transform(df, rules), path)],
            window_seconds,
        )

    return start


def _make_returns_starter(
    transform: Callable[[DataFrame], DataFrame], window_seconds: int = 0
) -> JobStarter:
    return _make_message_starter(
        lambda df, rules: transform(live_returns(df, rules)), window_seconds
    )


def _make_batch_starter(
    start_queries: Callable[[DataFrame, BatchTable, QueryRunner], Queries],
    schema: str,
    count_ticks: bool = False,
) -> JobStarter:
    def start(
        messages: DataFrame, path: str, runner: QueryRunner, rules: FeedRules
    ) -> Queries:
        table = BatchTable(messages.sparkSession, path, schema)
        ingestor = MessageIngestor(messages, runner, rules)
        return ingestor.start(
            lambda df: start_queries(
                live_returns(df, rules, count_ticks), table, runner
            )
        )

    return start


def _start_quotes_job(
    messages: DataFrame, path: str, runner: QueryRunner, _: FeedRules
) -> Queries:
    return start_latest_quotes(
        messages, QuoteTable(messages.sparkSession, path), runner
    )


def _start_gaps_job(
    messages: DataFrame, path: str, runner: QueryRunner, _: FeedRules
) -> Queries:
    table = BatchTable(messages.sparkSession, path, monitors.FEED_GAP_SCHEMA)
    return monitors.start_feed_gaps(messages, table, runner)


JOB_STARTERS: dict[str, JobStarter] = {
    "minute-bars": _make_message_starter(live_minute_bars, MINUTE),
    "latest-quotes": _start_quotes_job,
    "rolling-metrics": _make_returns_starter(
        signals.rolling_metrics, DEFAULT_WINDOW.length
    ),
    "market-breadth": _make_returns_starter(signals.market_breadth),
    "top-movers": _make_batch_starter(
        signals.start_top_movers, signals.TOP_MOVER_SCHEMA, count_ticks=True
    ),
    "decayed-volatility": _make_batch_starter(
        signals.start_decayed_volatility, signals.DECAYED_VOLATILITY_SCHEMA
    ),
    "feed-health": _make_message_starter(monitors.feed_health, MINUTE, on_arrival=True),
    "feed-delays": _make_message_starter(
        monitors.delay_quantiles, HOUR, on_arrival=True
    ),
    "feed-gaps": _start_gaps_job,
}
