"""One closing row per symbol and trading session, written after a gap in feed activity."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from tickfold.functions.clock import HOUR
from tickfold.storage.batch_table import BatchTable
from tickfold.streaming.runner import QueryRunner
from tickfold.streaming.statistics import STATISTICS_FIELDS

# Inactivity gap: a session ends at a message if no other follows within this many seconds.
SESSION_GAP_SECONDS = HOUR

_LATEST_METRICS_FIELDS = (
    f"last_window_end timestamp, last_close_return double, {STATISTICS_FIELDS}"
)
SESSION_CLOSE_SCHEMA = (
    f"symbol string, session_end timestamp, n_windows bigint, {_LATEST_METRICS_FIELDS}"
)

_GAP_MICROS = SESSION_GAP_SECONDS * 1_000_000


class SessionCloseWriter:
    """Writes `SESSION_CLOSE_SCHEMA` rows to `path`, keeping the open session in the checkpoint."""

    def __init__(self, spark: SparkSession, path: str, runner: QueryRunner):
        self._closed = BatchTable(spark, path, SESSION_CLOSE_SCHEMA)
        self._tallies = runner.state(
            spark, "session", f"{SESSION_CLOSE_SCHEMA}, last_seen timestamp"
        )

    def advance(self, windows: DataFrame, statistics: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of `feed.all_windows` and the `statistics` as of its returns.

        If windows are longer than the session gap, `statistics` must include their `last_seen`.
        """
        open_sessions = self._tallies.read_snapshot(before=batch_id).filter(
            col("session_end").isNull()
        )
        previous_activity = open_sessions.agg(F.max("last_seen").alias("last_seen"))
        session_ends, last_message_micros = _find_session_ends(
            windows.unionByName(previous_activity, allowMissingColumns=True)
        )

        # Any earlier session ended more than one gap before the window end, so that cutoff also
        # assigns a return to the right session.
        fallback_last_seen = timestamp_micros(unix_micros("as_of") - _GAP_MICROS)
        last_seen_columns = ["last_seen"] if "last_seen" in statistics.columns else []
        metric_names = StructType.fromDDL(STATISTICS_FIELDS).names
        new_rows = statistics.select(
            "symbol",
            coalesce(*last_seen_columns, fallback_last_seen).alias("last_seen"),
            lit(1).cast("bigint").alias("n_windows"),
            col("as_of").alias("last_window_end"),
            col("close_return").alias("last_close_return"),
            *metric_names,
        )
        # Messages without a return only keep the session open, so only the last one is needed.
        last_seen = timestamp_micros(lit(last_message_micros).cast("bigint")).alias(
            "last_seen"
        )
        activity = statistics.sparkSession.range(1, numPartitions=1).select(last_seen)
        candidate_ends = F.filter(
            lit(session_ends).cast("array<bigint>"),
            lambda end: end >= unix_micros("last_seen"),
        )
        sessions = (
            new_rows.unionByName(open_sessions.drop("session_end"))
            .unionByName(activity, allowMissingColumns=True)
            .withColumn("session_end", timestamp_micros(array_min(candidate_ends)))
            .groupBy("symbol", "session_end")
            .agg(
                F.sum("n_windows").alias("n_windows"),
                F.max(struct(*StructType.fromDDL(_LATEST_METRICS_FIELDS).names)).alias(
                    "latest"
                ),
                F.max("last_seen").alias("last_seen"),
            )
            .select("symbol", "session_end", "n_windows", "latest.*", "last_seen")
        )
        snapshot = self._tallies.append_snapshot(sessions, batch_id)
        if session_ends:
            closed_sessions = snapshot.filter(
                col("session_end").isNotNull() & (col("n_windows") > 0)
            )
            self._closed.append(closed_sessions.drop("last_seen"), batch_id)


def _find_session_ends(windows: DataFrame) -> tuple[list[int], int | None]:
    """Return the session end times and the time of the last message, in epoch microseconds.

    A session gap cannot fit inside a time bucket of the same length, so only the first and last
    timestamp of each bucket are collected.
    """
    timestamps = windows.select(
        coalesce("is_heartbeat", lit(False)).alias("is_heartbeat"),
        explode(array(unix_micros("first_seen"), unix_micros("last_seen"))).alias(
            "micros"
        ),
    )
    buckets = timestamps.dropna().groupBy(
        "is_heartbeat", expr(f"micros div {_GAP_MICROS}")
    )
    spans = buckets.agg(
        F.min("micros").alias("first"), F.max("micros").alias("last")
    ).collect()
    max_event_micros = max(span.last for span in spans)
    message_spans = sorted(
        (span.first, span.last) for span in spans if not span.is_heartbeat
    )
    session_ends = [
        last
        for (_, last), (next_first, _) in pairwise(
            [*message_spans, (max_event_micros, max_event_micros)]
        )
        if next_first - last > _GAP_MICROS
    ]
    return session_ends, max((last for _, last in message_spans), default=None)
