"""Build, encode, downsample and reconcile time-series points (`schemas.POINT_SCHEMA`)."""

from collections.abc import Mapping
from functools import cache, reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    lit,
    map_from_entries,
    max_by,
    reverse,
    size,
    struct,
    when,
)

from tickfold.functions.clock import HOUR, floor_time, utc_date
from tickfold.functions.line_protocol import (
    epoch_nanoseconds,
    field_names,
    to_line_protocol,
    series_key,
)
from tickfold.functions.numbers import finite_or_null, is_finite
from tickfold.operators.frames import with_columns_evaluated_once
from tickfold.schemas import POINT_KEY, PRICES

# Measurement and tag names that dashboards use to query a symbol's two series.
PRICE_MEASUREMENT_PREFIX = "time_series"
METRICS_MEASUREMENT_SUFFIX = "_HISTORICAL"
RETURN_TAG = "return"
PRICE_TAG = "price"

# Mappings from field name to source column for return points and metrics points.
RETURN_FIELDS = {**{price: f"{price}_return" for price in PRICES}, "volume": "volume"}
METRIC_FIELDS = {
    "avgOpenReturn": "avg_open_return",
    "avgCloseReturn": "avg_close_return",
    "stdOpenReturn": "std_open_return",
    "stdCloseReturn": "std_close_return",
    "volatilityOpen": "volatility_open",
    "volatilityClose": "volatility_close",
    "skewnessOpen": "skewness_open",
    "skewnessClose": "skewness_close",
    "kurtosisOpen": "kurtosis_open",
    "kurtosisClose": "kurtosis_close",
}


def price_measurement() -> Column:
    """Return the measurement name for a symbol's prices and returns."""
    return concat(lit(PRICE_MEASUREMENT_PREFIX), "symbol")


def metrics_measurement() -> Column:
    """Return the measurement name for a symbol's statistics."""
    return concat("symbol", lit(METRICS_MEASUREMENT_SUFFIX))


def is_return_or_metrics_point() -> Column:
    """Return whether a point belongs to one of the two series that the application writes."""
    measurement = col("measurement")
    is_known_measurement = measurement.startswith(
        PRICE_MEASUREMENT_PREFIX
    ) | measurement.endswith(METRICS_MEASUREMENT_SUFFIX)
    return is_known_measurement & (col("tag") == RETURN_TAG)


def point_columns(
    measurement: Column, tag: str, time_col: str, fields: Mapping[str, str]
) -> list[Column]:
    """Build a point's columns. `fields` maps names to columns; non-finite values become null."""
    return [
        measurement.alias("measurement"),
        lit(tag).alias("tag"),
        col(time_col).alias("point_time"),
        _field_map(*fields.items()).alias("fields"),
    ]


@cache
def _field_map(*fields: tuple[str, str]) -> Column:
    entries = ((lit(name), finite_or_null(col(column))) for name, column in fields)
    return create_map(*chain.from_iterable(entries))


def to_return_points(returns_df: DataFrame) -> DataFrame:
    """Convert each window to a point at `window_end` with its four returns and its volume."""
    columns = point_columns(
        price_measurement(), RETURN_TAG, "window_end", RETURN_FIELDS
    )
    return returns_df.select(*columns)


def to_metrics_points(metrics_df: DataFrame) -> DataFrame:
    """Convert each row to a point at `as_of` with the `METRIC_FIELDS` present in the input."""
    fields = {
        name: column
        for name, column in METRIC_FIELDS.items()
        if column in metrics_df.columns
    }
    return metrics_df.select(
        *point_columns(metrics_measurement(), RETURN_TAG, "as_of", fields)
    )


def to_price_points(ticks_df: DataFrame, tag: str = PRICE_TAG) -> DataFrame:
    """Convert each live tick to a point with its raw prices, keeping `id` and `message_id`."""
    fields = {name: name for name in (*PRICES, "volume")}
    return ticks_df.select(
        *point_columns(price_measurement(), tag, "ts", fields), "id", "message_id"
    )


def parse_write_log(writes_df: DataFrame) -> DataFrame:
    """Return the point and `write_id` of each write with a valid field, without deduplicating rows.

    A valid field has a non-empty name and a finite value. If a name is repeated within a write, its
    last valid value is used.
    """
    valid_fields = F.filter(
        "fields", lambda field: (field["name"] != "") & is_finite(field["value"])
    )
    latest_first = col("latest_first")
    deduplicated_fields = F.filter(
        latest_first,
        lambda field, index: array_position(latest_first["name"], field["name"])
        == index + 1,
    )
    cleaned_df = with_columns_evaluated_once(
        writes_df, {"latest_first": reverse(valid_fields)}
    )
    return cleaned_df.filter(size(latest_first) > 0).select(
        "measurement",
        coalesce("tag", lit("")).alias("tag"),
        "point_time",
        map_from_entries(deduplicated_fields).alias("fields"),
        "write_id",
    )


def encode_point_line() -> Column:
    """Encode a point as line protocol, or return null if it has no field values."""
    return to_line_protocol(*map(col, ("measurement", "tag", "fields", "point_time")))


def encode_write_log(writes_df: DataFrame) -> DataFrame:
    """Encode each distinct write as line protocol, with its series key, field names and time."""
    return (
        parse_write_log(writes_df)
        .select(
            "write_id",
            series_key(col("measurement"), col("tag")).alias("series_key"),
            field_names(col("fields")).alias("field_names"),
            epoch_nanoseconds(col("point_time")).try_cast("bigint").alias("time_ns"),
            encode_point_line().alias("line"),
        )
        .distinct()
    )


def downsample(values_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated field values to one summary row per series, field and UTC hour."""
    hour = floor_time(col("point_time"), HOUR).alias("hour_start")
    return values_df.groupBy("measurement", "tag", "field", hour).agg(
        count("*").alias("n_points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("avg_value"),
        max_by("value", "point_time").alias("last_value"),
    )


def reconcile(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count the matching, stale, missing and unexpected points per measurement and UTC date.

    Both inputs have one row per point, with a column for each expected field. A point whose fields
    are all null counts as absent. A point is stale if an expected value is missing from it or
    differs, which a backfill fixes. Stored values in fields that are expected to be null are
    counted in `n_leftover_fields`, since a backfill does not remove them.
    """
    fields = [name for name in expected_df.columns if name not in POINT_KEY]

    def pack_fields(points_df: DataFrame, alias: str) -> DataFrame:
        return points_df.dropna("all", subset=fields).select(
            *POINT_KEY, struct(*fields).alias(alias)
        )

    field_pairs = [(col("expected")[name], col("stored")[name]) for name in fields]
    field_matches = (
        expected.isNull() | expected.eqNullSafe(stored)
        for expected, stored in field_pairs
    )
    leftover_count = sum(
        (expected.isNull() & stored.isNotNull()).cast("int")
        for expected, stored in field_pairs
    )
    status = (
        when(col("stored").isNull(), "missing")
        .when(col("expected").isNull(), "unexpected")
        .when(reduce(and_, field_matches), "matching")
        .otherwise("stale")
    )
    status_counts = (
        count_if(status == name).alias(f"n_{name}")
        for name in ("matching", "stale", "missing", "unexpected")
    )
    n_leftover = F.sum(when(status != "unexpected", leftover_count).otherwise(0))
    joined_df = pack_fields(expected_df, "expected").join(
        pack_fields(stored_df, "stored"), list(POINT_KEY), "full"
    )
    daily_groups = joined_df.groupBy(
        "measurement", utc_date(col("point_time")).alias("point_date")
    )
    return daily_groups.agg(*status_counts, n_leftover.alias("n_leftover_fields"))
