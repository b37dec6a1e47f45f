"""Parse queue messages into typed ticks and assign rejection reasons to invalid messages."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    make_valid_utf8,
    octet_length,
    schema_of_variant,
    spark_partition_id,
    when,
)

from tickfold.functions.clock import parse_utc, seconds_between
from tickfold.functions.csv_text import is_blank
from tickfold.functions.numbers import parse_decimal
from tickfold.operators.frames import with_columns_evaluated_once
from tickfold.operators.windows import TickLayout
from tickfold.schemas import PRICES

TICK_COLUMNS = ("message_id", "published_at", "symbol", "ts", "id", *PRICES, "volume")

# Sort order of a symbol's live ticks. Null ids sort first; message_id is the final tiebreaker.
LIVE_TICK_LAYOUT = TickLayout(("ts", "id", "message_id"))

# Maximum delay between market time and publish time for a tick to count as timely.
MAX_DELAY_SECONDS = 30

_NUMERIC_FIELDS = (*PRICES, "volume")

# Numbers may be quoted or unquoted, so read them as strings. A variant preserves its JSON type.
_JSON_SCHEMA = "symbol variant, " + ", ".join(
    f"{key} string" for key in ("timestamp", "id", *_NUMERIC_FIELDS, "unparsed")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Salting spreads the duplicates of one message in a micro-batch over at most this many tasks.
_DEDUP_SALT_BUCKETS = 32


def payload_text() -> Column:
    """Decode the payload as UTF-8, replacing invalid bytes."""
    return make_valid_utf8(col("payload").cast("string"))


def is_heartbeat() -> Column:
    """Return whether a row is a heartbeat, which carries the queue's time but no message."""
    return col("message_id").isNull()


def is_valid() -> Column:
    """Return whether a decoded message is a valid tick."""
    return col("reason").isNull()


def delay_seconds() -> Column:
    """Return the seconds between a tick's market time and its publish time."""
    return seconds_between(col("ts"), col("published_at"))


def arrival_status(max_delay_seconds: float = MAX_DELAY_SECONDS) -> Column:
    """Classify a tick as 'early' (published before its market time), 'timely' or 'late'."""
    delay = delay_seconds()
    return (
        when(delay < 0, "early")
        .when(delay <= max_delay_seconds, "timely")
        .otherwise("late")
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the tick columns and `reason` to a batch or streaming DataFrame of messages.

    `reason` is null for a valid tick, and otherwise names the first failed validation check.
    Malformed payloads never raise an error. Unknown keys and text after the JSON object are
    ignored. A symbol that is not a JSON string is treated as missing.
    """
    json = col("json")
    parsed_df = with_columns_evaluated_once(
        messages_df,
        {"json": from_json(payload_text(), _JSON_SCHEMA, _STRICT_JSON_OPTIONS)},
    )
    is_string_symbol = schema_of_variant(json["symbol"]) == "STRING"
    typed_cols = {
        "symbol": when(is_string_symbol, json["symbol"].cast("string")),
        "ts": parse_utc(json["timestamp"]),
        **{key: parse_decimal(json[key]) for key in _NUMERIC_FIELDS},
    }
    typed_df = with_columns_evaluated_once(parsed_df, typed_cols)
    return typed_df.withColumns(
        {"id": json["id"], "reason": _rejection_reason(json)}
    ).drop("json")


def _rejection_reason(json: Column) -> Column:
    is_present = {key: coalesce(json[key], lit("")) != "" for key in _NUMERIC_FIELDS}
    return (
        when(json.isNull(), "empty")
        .when(json["unparsed"].isNotNull(), "bad_json")
        .when(col("symbol").isNull() | is_blank(col("symbol")), "missing_symbol")
        .when(reduce(or_, (~is_present[key] for key in PRICES)), "missing_price")
        .when(
            reduce(
                or_, (is_present[key] & col(key).isNull() for key in _NUMERIC_FIELDS)
            ),
            "bad_number",
        )
        .when(col("ts").isNull(), "bad_timestamp")
    )


def filter_valid_ticks(messages_df: DataFrame) -> DataFrame:
    """Return the `TICK_COLUMNS` of every valid tick, without deduplicating redeliveries."""
    return decode_messages(messages_df).filter(is_valid()).select(*TICK_COLUMNS)


def parse_ticks(messages_df: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of messages into valid, deduplicated ticks.

    Streaming input may arrive in any order, so the deduplication state retains the id of every
    tick seen. The windowed jobs in `streaming` do not need this unbounded state.
    """
    ticks_df = filter_valid_ticks(messages_df)
    if not ticks_df.isStreaming:
        return ticks_df.distinct()
    salted_df = ticks_df.withColumn("salt", spark_partition_id() % _DEDUP_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates(["message_id", "salt"])
        .drop("salt")
        .dropDuplicates(["message_id"])
    )


def build_quarantine_records(decoded_df: DataFrame) -> DataFrame:
    """Return one row per invalid message, with its rejection reason, payload and delivery count."""
    invalid_df = decoded_df.filter(~is_valid() & ~is_heartbeat())
    return invalid_df.groupBy("message_id", "published_at", "reason", "payload").agg(
        coalesce(octet_length("payload"), lit(0)).cast("bigint").alias("n_bytes"),
        count("*").alias("deliveries"),
    )
