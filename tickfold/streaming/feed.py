"""The live return stream, which is the input to most streaming jobs.

Whether a tick is accepted depends only on its market time and publish time, never on its
micro-batch. Each window's return is emitted once, when the window is final. These functions accept
raw messages or decoded ones from an `intake.MessageIngestor`. Jobs use the latter because the
ingestor routes every message that a watermark would otherwise drop to a side output.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from tickfold.operators.bars import aggregate_minute_bars
from tickfold.operators.messages import (
    MAX_DELAY_SECONDS,
    decode_messages,
    is_heartbeat,
    arrival_status,
)
from tickfold.operators.windows import (
    DEFAULT_WINDOW,
    SlidingWindow,
    TickLayout,
    aggregate_windows,
    return_columns,
    window_columns,
)
from tickfold.schemas import PRICES

LIVE_RETURN_SCHEMA = (
    "symbol string, window_end timestamp, n_ticks bigint, open_return double, "
    "high_return double, low_return double, close_return double, volume double, id string"
)
MINUTE_BAR_SCHEMA = (
    "symbol string, minute_start timestamp, n_ticks bigint, open double, high double, "
    "low double, close double, volume double, weighted_close double"
)

# Sort keys for a symbol's ticks, by market time and by arrival time. Null id or origin sorts first.
MARKET_TICK = TickLayout(("ts", "id", "origin", "message_id"))
_INGESTED_TICK = TickLayout(("ts", "origin", "message_id"), (*PRICES, "volume", "id"))


@dataclass(frozen=True)
class FeedRules:
    """Windowing and lateness settings for the live feed.

    A tick is on time if it was published 0 to `max_delay_seconds` after its market time. The queue
    may deliver messages out of order by up to `max_disorder_seconds`.
    With `arrival_clock`, windows are based on publish time: ticks are never early or late, and do
    not need a market time.

    The final windows are closed when the feed ends or has been idle for `quiet_seconds`.
    If that is None, they stay open until a later message arrives.
    """

    window: SlidingWindow = DEFAULT_WINDOW
    max_delay_seconds: int = MAX_DELAY_SECONDS
    max_disorder_seconds: int = 10
    arrival_clock: bool = False
    quiet_seconds: float | None = 60

    @property
    def patience_seconds(self) -> int:
        """The allowed lateness: how far a message's `event_time` may lag the maximum seen."""
        return self.max_disorder_seconds + (
            0 if self.arrival_clock else self.max_delay_seconds
        )

    @property
    def watermark(self) -> str:
        """The watermark delay on `event_time`. Adds a second as Spark drops rows at the bound."""
        return f"{self.patience_seconds + 1} seconds"

    @property
    def layout(self) -> TickLayout:
        return _INGESTED_TICK if self.arrival_clock else MARKET_TICK

    def on_arrival(self) -> "FeedRules":
        """Return a copy of these rules with `arrival_clock` enabled."""
        return replace(self, arrival_clock=True)

    def objection(self) -> Column:
        """Return the rejection reason for a decoded message, or null if it is accepted."""
        reason = col("reason")
        if self.arrival_clock:
            return when(
                (reason != "bad_timestamp") | col("published_at").isNull(), reason
            )
        return coalesce(
            reason, nullif(arrival_status(self.max_delay_seconds), lit("timely"))
        )

    def event_time(self) -> Column:
        """Return the time used to window a decoded tick. Other rows use their publish time."""
        if self.arrival_clock:
            return col("published_at")
        return when(self.objection().isNull(), col("ts")).otherwise(col("published_at"))


DEFAULT_RULES = FeedRules()


def decoded(messages: DataFrame) -> DataFrame:
    """Decode `messages` unless already decoded. The result has a nullable `origin` column.

    A missing publish time defaults to the message's market time.
    """
    if "payload" not in messages.columns:
        return messages
    origin = col("origin") if "origin" in messages.columns else lit(None).cast("string")
    filled_columns = {"origin": origin, "published_at": coalesce("published_at", "ts")}
    return decode_messages(messages).withColumns(filled_columns)


def live_returns(
    messages: DataFrame, rules: FeedRules = DEFAULT_RULES, count_ticks: bool = False
) -> DataFrame:
    """Compute windowed returns from the ticks accepted by `rules`, in streaming or batch mode.

    Returns the `LIVE_RETURN_SCHEMA` columns, plus `window` for downstream streaming aggregation.
    `n_ticks` is included only with `count_ticks`. It is the only column affected by redelivery, so
    omitting it avoids keeping message ids in streaming state.
    """
    windows_df = aggregate_windows(
        _watermarked_ticks(messages, rules), rules.layout, rules.window, count_ticks
    )
    return windows_df.filter(rules.layout.ends_differ()).select(
        *_return_output_columns(count_ticks), "window"
    )


def arrival_returns(
    messages: DataFrame, rules: FeedRules = DEFAULT_RULES, count_ticks: bool = False
) -> DataFrame:
    """Compute `live_returns` with windows based on publish time."""
    return live_returns(messages, rules.on_arrival(), count_ticks)


def all_windows(
    messages: DataFrame, rules: FeedRules, count_ticks: bool = False
) -> DataFrame:
    """Return all non-empty windows, flagging those that `live_returns` emits with `is_return`.

    `first_seen` and `last_seen` are the event times of a window's first and last rows. Non-tick
    messages are grouped under the empty symbol, as are heartbeats, which have `is_heartbeat` set.
    """
    events_df = _with_watermark(messages, rules).withColumn(
        "is_heartbeat", is_heartbeat()
    )
    windows_df = aggregate_windows(
        events_df, rules.layout, rules.window, count_ticks, by=["is_heartbeat"]
    )
    return windows_df.select(
        *_return_output_columns(count_ticks),
        ((col("symbol") != "") & rules.layout.ends_differ()).alias("is_return"),
        "is_heartbeat",
        col("first.ts").alias("first_seen"),
        col("last.ts").alias("last_seen"),
    )


def live_minute_bars(
    messages: DataFrame, rules: FeedRules = DEFAULT_RULES
) -> DataFrame:
    """Build one-minute bars from ticks accepted by `rules`; see `bars.aggregate_minute_bars`."""
    return aggregate_minute_bars(_watermarked_ticks(messages, rules), rules.layout)


def _with_watermark(messages: DataFrame, rules: FeedRules) -> DataFrame:
    """Watermark all rows on their event time, as `ts`. Only accepted ticks keep their symbol.

    All other rows get the empty string as their symbol.
    """
    is_accepted = rules.objection().isNull() & ~is_heartbeat()
    event_time = rules.event_time()
    events_df = decoded(messages).select(
        "message_id",
        "origin",
        when(is_accepted, col("symbol")).otherwise("").alias("symbol"),
        event_time.alias("ts"),
        when(is_accepted, event_time).alias("tick_ts"),
        "id",
        *PRICES,
        "volume",
    )
    return events_df.withWatermark("ts", rules.watermark)


def _watermarked_ticks(messages: DataFrame, rules: FeedRules) -> DataFrame:
    # Filters on the event-time column are not pushed below the watermark, so all rows advance it.
    return _with_watermark(messages, rules).filter(col("ts").eqNullSafe(col("tick_ts")))


def _return_output_columns(count_ticks: bool) -> list[Column | str]:
    return ["symbol", *window_columns(count_ticks), *return_columns(), "last.id"]
