"""Predict the probability that a symbol's next price move is up from its last two moves.

The model is a Laplace-smoothed frequency table over nine feature combinations: whether the bar
closed below, at or above its open, and likewise for the previous close. It captures how often
moves revert.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, signum

from tickfold.functions.clock import utc_date
from tickfold.operators.archive import ARCHIVE_ORDER, filter_complete_ticks
from tickfold.operators.ordering import pair_consecutive_rows
from tickfold.schemas import SIDES
from tickfold.storage.files import materialize

FEATURE_COLUMNS = ("bar_sign", "move_sign")


def build_direction_examples(archive_df: DataFrame) -> DataFrame:
    """Label the ticks that have a same-day previous and next tick and a different next close."""
    ticks_df = filter_complete_ticks(archive_df).select(
        "symbol", *ARCHIVE_ORDER, *SIDES
    )
    date = utc_date(col("ts"))
    moves_df = materialize(
        pair_consecutive_rows(ticks_df, "symbol", ARCHIVE_ORDER)
        .filter(date == utc_date(col("previous.ts")))
        .select(
            "tick_id",
            "symbol",
            date.alias("date"),
            col("previous.tick_id").alias("previous_id"),
            signum(col("close") - col("open")).cast("int").alias("bar_sign"),
            signum(col("close") - col("previous.close")).cast("int").alias("move_sign"),
        ),
        "moves",
    )
    labels_df = moves_df.filter(col("move_sign") != 0).select(
        col("previous_id").alias("tick_id"), (col("move_sign") > 0).alias("went_up")
    )
    return moves_df.drop("previous_id").join(labels_df, "tick_id")


def tick_direction_model(archive_df: DataFrame) -> DataFrame:
    """Train on all days before the latest one and score the latest day's examples."""
    examples_df = materialize(
        build_direction_examples(archive_df), "direction-examples"
    )
    test_date = lit(examples_df.agg(F.max("date")).first()[0])
    smoothed_probability = (count_if("went_up") + 1) / (count("*") + 2)
    train_df = examples_df.filter(col("date") < test_date)
    model_df = train_df.groupBy(*FEATURE_COLUMNS).agg(
        smoothed_probability.alias("probability_up")
    )
    # The model has at most nine rows, so it is safe to broadcast.
    scored_df = examples_df.filter(col("date") == test_date).join(
        broadcast(model_df), list(FEATURE_COLUMNS), "left"
    )
    return scored_df.select("tick_id", "symbol", "went_up", "probability_up").fillna(
        0.5, "probability_up"
    )
