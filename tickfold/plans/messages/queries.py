"""Batch queries over the queue messages in `tick_messages`."""

from pyspark.sql import DataFrame, SparkSession

from tickfold.jobs.points import correct_late_ticks, correct_metrics
from tickfold.operators import corrections, messages
from tickfold.plans.inputs import read_history_returns, read_tick_messages
from tickfold.storage.files import materialize, new_scratch_path
from tickfold.storage.point_store import PointStore


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the messages and parse them into typed ticks.

    Numbers may be quoted or unquoted, and unknown keys are ignored. Invalid messages are handled by
    `quarantine_messages`.
    """
    return messages.parse_ticks(read_tick_messages(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to a quarantine table and return their rejection reasons.

    The table keeps each raw payload, so it can be shared with the publisher or fixed and
    reprocessed.
    """
    decoded = messages.decode_messages(read_tick_messages(spark, data_dir))
    return materialize(messages.build_quarantine_records(decoded), "quarantine").drop(
        "payload"
    )


def late_tick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the return points whose windows missed a late tick, and list the corrections.

    The stream cannot wait for every tick. This job runs after the trading session and upserts only
    the affected points.
    """
    store = PointStore(spark, new_scratch_path(spark, "points"))
    return correct_late_ticks(read_tick_messages(spark, data_dir), store)


def late_tick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and overwrite the running statistics of the live sessions, including late ticks.

    One row per window return. Correcting a return invalidates all later statistics for its symbol.
    """
    store = PointStore(spark, new_scratch_path(spark, "points"))
    return correct_metrics(
        read_history_returns(spark, data_dir),
        read_tick_messages(spark, data_dir),
        store,
    )


def allowed_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of windows missing a tick for allowed delays of 5 seconds to 1 hour."""
    ticks = messages.filter_valid_ticks(read_tick_messages(spark, data_dir))
    return corrections.evaluate_allowed_delays(ticks)
