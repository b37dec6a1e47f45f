"""Builders for small test inputs. All symbols and prices are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickfold import schemas

MARKET_OPEN = datetime(2024, 3, 6, 9, 30, tzinfo=UTC)
FIRST_DAY = date(2023, 1, 1)

CLOSE_RETURNS_SCHEMA = "symbol string, trade_date date, close_return double"
CURRENT_RETURNS_SCHEMA = (
    "symbol string, trade_date date, open_return double, close_return double"
)

# Sentinel: pass as a field's value to omit that field from the payload.
ABSENT = object()


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after market open, which falls on a window boundary."""
    return MARKET_OPEN + timedelta(seconds=seconds)


def date_at(day_offset: int) -> date:
    return FIRST_DAY + timedelta(days=day_offset)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def payload(second: int = 0, price: object = 100, **overrides: object) -> bytes:
    """Build a JSON tick for symbol 'A' with all prices set to `price`, then apply `overrides`."""
    tick = {
        "symbol": "A",
        "timestamp": f"{timestamp_at(second):%Y-%m-%d %H:%M:%S}",
        **dict.fromkeys(schemas.PRICES, str(price)),
        "volume": "7",
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in tick.items() if value is not ABSENT}
    ).encode()


def make_message(
    message_id: int, second: int, price: object = 100, delay: float = 1, **overrides
) -> tuple:
    """Build a message published `delay` seconds after its tick's event time."""
    return (
        message_id,
        timestamp_at(second + delay),
        overrides.get("symbol", "A"),
        payload(second, price, **overrides),
    )


def make_heartbeat(second: int) -> tuple:
    return None, timestamp_at(second), None, None


def make_archived_tick(
    message_id: int, second: float, price: float | None, symbol: str = "A", volume=1.0
):
    return message_id, symbol, timestamp_at(second), price, price, price, price, volume


def make_history_lines(
    symbol: str, file_name: str, lines: Sequence[str]
) -> list[tuple]:
    return [
        (symbol, file_name, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_close_returns_df(
    spark: SparkSession, returns_by_symbol: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build a DataFrame of close returns on consecutive days. None marks a missing day."""
    rows = [
        (symbol, date_at(day_offset), float(value))
        for symbol, values in returns_by_symbol.items()
        for day_offset, value in enumerate(values)
        if value is not None
    ]
    return make_df(spark, CLOSE_RETURNS_SCHEMA, rows)


class FileStreamSource:
    """A directory-backed streaming source that reads one Parquet file per micro-batch."""

    def __init__(
        self, spark: SparkSession, directory: Path, schema: str = schemas.MESSAGE_SCHEMA
    ):
        self.folder = directory
        self._spark = spark
        self._schema = schema
        self._delivered = 0
        directory.mkdir()

    def deliver(self, *batches: Iterable[Sequence]) -> DataFrame:
        """Write one file per batch and return a streaming DataFrame over all batches so far."""
        for rows in batches:
            self._delivered += 1
            path = self.folder / f"{self._delivered}.parquet"
            pq.write_table(make_arrow_table(self._schema, rows), path)
            os.utime(path, (self._delivered, self._delivered))
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder))
