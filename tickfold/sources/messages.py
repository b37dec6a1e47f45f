"""Read live message streams from any queue and normalize them to `schemas.MESSAGE_SCHEMA`.

A source with non-numeric IDs also adds a string column, `origin`. Messages with equal timestamps
are ordered by `origin` and then by `message_id`.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    expr,
    lit,
    lpad,
    replace,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tickfold.schemas import MESSAGE_SCHEMA

# File formats that need an explicit schema.
_TABLE_FORMATS = ("parquet", "orc", "json", "csv")

# A message ID packs the Kafka offset into this many low bits, with the partition in the high bits.
_OFFSET_BITS = 47

# Default limits on the micro-batch size when processing a backlog.
_KAFKA_TRIGGER_OPTIONS = {"maxOffsetsPerTrigger": "5000000"}
_FILE_TRIGGER_OPTIONS = {"maxBytesPerTrigger": str(2**30)}


@dataclass(frozen=True)
class MessageColumns:
    """Maps each message field to a source column name or SQL expression.

    A field left as None defaults to its column in `schemas.MESSAGE_SCHEMA`, if the source has it;
    the payload then falls back to `value`. An `id` may be numeric or a string. Without one, every
    row is a distinct message, in source order. Without a `time`, each tick's event time is used as
    its publish time; pass `current_timestamp()` to use processing time instead.
    """

    payload: str | None = None
    id: str | None = None
    time: str | None = None


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert the records of a single Kafka topic to the message schema."""
    partition = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition + col("offset")).alias("message_id"),
        col("timestamp").alias("published_at"),
        col("key").cast("string").alias("routing_key"),
        col("value").alias("payload"),
    )


def from_columns(
    df: DataFrame, columns: MessageColumns, is_file_source: bool = False
) -> DataFrame:
    """Convert the rows of any source with a payload to the message schema."""

    def resolve_column(
        expression: str | None, default_name: str, fallback: Column = lit(None)
    ) -> Column:
        if expression:
            return expr(expression)
        return col(default_name) if default_name in df.columns else fallback

    time = (
        resolve_column(columns.time, "published_at")
        .cast("timestamp")
        .alias("published_at")
    )
    payload = (
        resolve_column(columns.payload, "payload", col("value"))
        .cast("binary")
        .alias("payload")
    )
    content_columns = (
        time,
        resolve_column(None, "routing_key").cast("string").alias("routing_key"),
        payload,
    )
    if not columns.id and "message_id" not in df.columns:
        origin = _file_block_key() if is_file_source else _batch_partition_key()
        base_id = shiftrightunsigned(xxhash64(origin), 2).alias("message_id")
        keyed_df = df.select(base_id, *content_columns, origin.alias("origin"))
        return keyed_df.mapInArrow(_add_row_offsets, keyed_df.schema)

    source_id = resolve_column(columns.id, "message_id")
    is_integral = isinstance(df.select(source_id).schema[0].dataType, IntegralType)
    message_id = (
        source_id.cast("bigint")
        if is_integral
        else when(source_id.isNotNull(), xxhash64(source_id))
    )
    # Only a row with neither an ID nor a payload is a heartbeat.
    message_id = coalesce(
        message_id, when(payload.isNotNull(), xxhash64(payload, time))
    )
    origin = [] if is_integral else [source_id.cast("string").alias("origin")]
    return df.select(message_id.alias("message_id"), *content_columns, *origin)


def read_message_stream(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    columns: MessageColumns = MessageColumns(),
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Open a Spark streaming source with `options`, such as `path` or `subscribe`.

    Kafka records use a fixed mapping. Other sources are mapped using `columns`, and tabular files
    are read with `schema`. Text files have one payload per line, ordered by file name and line.
    Files without timestamps are treated as a recording: all pending files are read in one
    micro-batch, so their ticks may be out of order.
    """
    reader = spark.readStream.format(source_format)
    if source_format == "kafka":
        return from_kafka(
            reader.options(**_KAFKA_TRIGGER_OPTIONS).options(**options).load()
        )
    is_table_format = source_format in _TABLE_FORMATS
    is_file_source = is_table_format or source_format == "text"
    has_timestamps = columns.time or (is_table_format and "published_at" in schema)
    if (
        is_file_source
        and has_timestamps
        and "maxfilespertrigger" not in map(str.lower, options)
    ):
        reader = reader.options(**_FILE_TRIGGER_OPTIONS)
    if is_table_format:
        reader = reader.schema(schema)
    return from_columns(reader.options(**options).load(), columns, is_file_source)


def _file_block_key() -> Column:
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return concat_ws("\t", path, lpad("_metadata.file_block_start", 15, "0"))


def _batch_partition_key() -> Column:
    return concat_ws(
        " ", unix_micros(current_timestamp()), lpad(spark_partition_id(), 6, "0")
    )


def _add_row_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each `message_id` the row's offset within its run of consecutive equal IDs.

    This uses Arrow batches because no column expression can number rows in a streaming DataFrame.
    """
    previous_id, run_length = -1, 0
    for batch in filter(len, batches):
        base_ids = batch["message_id"].to_numpy()
        row_indices = np.arange(len(batch))
        run_starts = np.where(
            np.diff(base_ids, prepend=previous_id) != 0, row_indices, -run_length
        )
        offsets = row_indices - np.maximum.accumulate(run_starts)
        previous_id = base_ids[-1]
        run_length = offsets[-1] + 1
        yield batch.set_column(0, batch.schema.field(0), pa.array(base_ids + offsets))
