"""A merge-on-read time-series store on Parquet: writes are appended and resolved per field on read.

The cost of a write depends only on its own size, not the store's, and repeating it changes no
value. Data is partitioned by the UTC date of `point_time`, with one subdirectory per write, so each
date can be read, compacted and expired independently.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    map_contains_key,
    map_filter,
    map_from_entries,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tickfold.functions.clock import utc_date
from tickfold.operators.frames import filter_from_min_bound
from tickfold.operators.points import parse_write_log
from tickfold.schemas import POINT_SCHEMA, POINT_KEY
from tickfold.storage.files import (
    RAW_LOCAL_FS_OPTIONS,
    Location,
    create_empty_table,
    materialize,
)

# Conflicting writes to a field resolve to the highest version, with nulls ordered first. Computed
# points are versioned by write time. Write log entries and ticks use their own ordering columns
# instead, so the result is independent of arrival order.
_VERSION_COLUMNS = {"written_at": "bigint", "source_id": "string", "write_id": "bigint"}
_SCHEMA = ", ".join(
    [POINT_SCHEMA, *(f"{name} {dtype}" for name, dtype in _VERSION_COLUMNS.items())]
)

# Manifest file in a compacted directory, listing the directories it supersedes in that partition.
_REPLACES_MARKER = "_replaces"

_SERIES_DAY_KEY = ["measurement", "tag", "point_date"]


def _with_version(points: DataFrame) -> DataFrame:
    version_columns = (
        col(name) if name in points.columns else lit(None).cast(dtype).alias(name)
        for name, dtype in _VERSION_COLUMNS.items()
    )
    return points.select(*POINT_KEY, "fields", *version_columns)


def _with_point_date(points: DataFrame) -> DataFrame:
    return points.withColumn("point_date", utc_date(col("point_time")))


def _versioned_value() -> Column:
    return struct(*_VERSION_COLUMNS, "value")


def _group_by_field(points: DataFrame) -> GroupedData:
    exploded_df = _with_version(points).select(
        "*", explode("fields").alias("field", "value")
    )
    return exploded_df.groupBy("point_time", "measurement", "tag", "field")


def _collect_field_map() -> Column:
    return map_from_entries(collect_list(struct("field", "value"))).alias("fields")


def resolve_latest_values(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per point and field, with the `value` and `write_id` of its latest version.

    `extra_aggs` are additional aggregations over all writes to the field.
    """
    latest = F.max(_versioned_value())
    values_df = _group_by_field(points).agg(
        latest["value"].alias("value"),
        latest["write_id"].alias("write_id"),
        *extra_aggs,
    )
    non_key_columns = (name for name in values_df.columns if name not in POINT_KEY)
    return values_df.filter(col("value").isNotNull()).select(
        *POINT_KEY, *non_key_columns
    )


def collect_points(values_df: DataFrame) -> DataFrame:
    """Collect resolved field values into one row per point."""
    return values_df.groupBy(*POINT_KEY).agg(_collect_field_map())


class PointStore:
    """The point store at `path`. Supports concurrent writers and a single maintenance job.

    `points_per_write` limits the number of points per output file. `dates` restricts all reads to
    those date partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        points_per_write: int | None = None,
        dates: Iterable[date | str] | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._points_per_write = points_per_write
        self._dates = ["*"] if dates is None else list(map(str, dates))

    def on(self, *dates: date | str) -> PointStore:
        """Return a view of this store that reads only the given UTC date partitions."""
        return PointStore(self._spark, self._root.path, self._points_per_write, dates)

    def write(self, points: DataFrame) -> int:
        """Upsert the fields in `points` and return the write's version. Nulls delete fields."""
        written_at = time.time_ns()
        self._append(points.withColumn("written_at", lit(written_at)))
        return written_at

    def merge(self, points: DataFrame) -> int:
        """Upsert like `write`, but leave the stored field unchanged where the new value is null."""
        non_null_fields = map_filter("fields", lambda _, value: value.isNotNull())
        return self.write(points.withColumn("fields", non_null_fields))

    def write_ticks(self, points: DataFrame) -> None:
        """Write `to_price_points` output, keeping each point's last tick by id and message id."""
        order_columns = (
            col("id").alias("source_id"),
            col("message_id").alias("write_id"),
        )
        last_tick = max_by(
            struct(*order_columns, "fields"), struct(*order_columns)
        ).alias("last")
        deduplicated_df = points.groupBy("point_time", "measurement", "tag").agg(
            last_tick
        )
        self._append(deduplicated_df.select(*POINT_KEY, "last.*"))

    def apply_log(self, write_log: DataFrame) -> None:
        """Apply the write log entries (`schemas.POINT_WRITE_SCHEMA`) that are not yet stored."""
        write_key = ["write_id", *POINT_KEY]
        points = parse_write_log(write_log).dropDuplicates(write_key)
        applied_df = filter_from_min_bound(
            self._read(), "write_id", write_log, "write_id"
        )
        self._append(points.join(applied_df, write_key, "left_anti"))

    def values(self) -> DataFrame:
        """Return `value`, `write_id` (if any) and the stored `n_writes` per point and field."""
        return resolve_latest_values(self._read(), count("*").alias("n_writes"))

    def points(self) -> DataFrame:
        """Return one row per point, with its resolved `fields`."""
        return collect_points(self.values())

    def columns(self, *fields: str) -> DataFrame:
        """Return one row per point, with `fields` pivoted to columns and the latest `write_id`."""

        def resolve_field(name: str) -> Column:
            versioned_value = struct(
                *_VERSION_COLUMNS, col("fields")[name].alias("value")
            )
            return F.max(when(map_contains_key("fields", name), versioned_value))[
                "value"
            ].alias(name)

        latest_write_id = F.max(struct(*_VERSION_COLUMNS))["write_id"].alias("write_id")
        grouped_points = self._read().groupBy("point_time", "measurement", "tag")
        return grouped_points.agg(*map(resolve_field, fields), latest_write_id)

    def changes(self, version: int) -> DataFrame:
        """Label each stored value as inserted, updated or kept by writes at or after `version`."""
        is_new = coalesce(col("written_at") >= version, lit(False))
        previous = F.max(when(~is_new, _versioned_value()))["value"]
        action = (
            when(~bool_or(is_new), "kept")
            .when(previous.isNull(), "inserted")
            .otherwise("updated")
        )
        values_df = resolve_latest_values(
            self._read(), previous.alias("previous_value"), action.alias("action")
        )
        return values_df.drop("write_id")

    def maintain(self, keep_dates: int | None = None) -> DataFrame:
        """Compact dates with new writes and expire all but the latest `keep_dates` non-empty dates.

        Each partition is committed by a single rename, so an interrupted run loses no data and can
        be retried. Values keep their versions, so compaction does not affect how later writes are
        resolved. Superseded directories are deleted if this process wrote them; `obsolete_folders`
        lists the rest.

        Returns one row per series and date, with the `action`, the entry counts `n_written`,
        `n_superseded` and `n_expired`, and the remaining `n_values` and `n_points`.
        Without `keep_dates`, nothing expires and partitions without new writes are not scanned.
        """
        if keep_dates is not None and keep_dates < 1:
            raise ValueError("at least one date must be kept")
        active_dirs, _ = self._folders()
        dirty_dates = {
            day for day, names in active_dirs.items() if not _is_compacted(names)
        }
        scoped_store = self.on(*(dirty_dates if keep_dates is None else active_dirs))
        before_aggs = F.sum("n_writes").alias("n_written"), count("*").alias(
            "n_settled"
        )
        before_df = materialize(
            _with_point_date(scoped_store.values())
            .groupBy(_SERIES_DAY_KEY)
            .agg(*before_aggs),
            "store-days",
        )

        dates_df = before_df.select("point_date").distinct().orderBy(desc("point_date"))
        retained_dates = (
            [row.point_date for row in dates_df.take(keep_dates)] if keep_dates else []
        )
        retention_cutoff = str(min(retained_dates, default=date.min))
        expired_dates = {day for day in active_dirs if day < retention_cutoff}
        if dirty_dates or expired_dates:
            self._replace(
                {day: active_dirs[day] for day in dirty_dates | expired_dates},
                expired_dates,
            )
        self._sweep()

        after_aggs = count("*").alias("n_values"), count_distinct("point_time").alias(
            "n_points"
        )
        after_df = (
            _with_point_date(scoped_store.values())
            .groupBy(_SERIES_DAY_KEY)
            .agg(*after_aggs)
        )
        is_retained = col("point_date") >= retention_cutoff
        return before_df.join(after_df, _SERIES_DAY_KEY, "left").select(
            *_SERIES_DAY_KEY,
            when(is_retained, "compacted").otherwise("expired").alias("action"),
            "n_written",
            (col("n_written") - col("n_settled")).alias("n_superseded"),
            when(is_retained, 0).otherwise(col("n_settled")).alias("n_expired"),
            *(zeroifnull(name).alias(name) for name in ("n_values", "n_points")),
        )

    def obsolete_folders(self) -> list[str]:
        """List the directories superseded by maintenance but written by another process.

        The store never reads them again, so its owner can safely delete them.
        """
        _, superseded_dirs = self._folders()
        return [
            self._folder(day, name).path
            for day, names in superseded_dirs.items()
            for name in names
        ]

    def _folder(self, day: str, name: str) -> Location:
        return self._root / f"point_date={day}/{name}"

    def _folders(self) -> tuple[dict[str, set[str]], dict[str, set[str]]]:
        """Return the active and the superseded directory names, each keyed by date."""
        active_dirs = defaultdict(set)
        superseded_dirs = {}
        for day in self._dates:
            for path in self._root.paths(f"point_date={day}/*=*"):
                partition, name = path.split("/")[-2:]
                active_dirs[partition.removeprefix("point_date=")].add(name)
        for day, names in active_dirs.items():
            manifests = (
                self._folder(day, name) / _REPLACES_MARKER
                for name in names
                if not _is_write_dir(name)
            )
            superseded_dirs[day] = names & set(
                chain(
                    *(manifest.read_bytes().decode().split() for manifest in manifests)
                )
            )
            names -= superseded_dirs[day] | {
                name for name in names if name.startswith("expired=")
            }
        return {
            day: names for day, names in active_dirs.items() if names
        }, superseded_dirs

    def _read(self, dirs_by_date: dict[str, set[str]] | None = None) -> DataFrame:
        dirs_by_date = self._folders()[0] if dirs_by_date is None else dirs_by_date
        root = self._root.path
        paths = [
            f"{root}/point_date={day}/{name}"
            for day in dirs_by_date
            for name in dirs_by_date[day]
        ]
        if not paths:
            return create_empty_table(self._spark, _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _stage(self, points: DataFrame, points_per_file: int | None = None) -> Location:
        """Write `points` to a hidden staging directory, partitioned by date."""
        staging_dir = self._root.new_folder("_staged")
        writer = _with_point_date(_with_version(points)).write.partitionBy("point_date")
        writer.options(
            maxRecordsPerFile=points_per_file or 0, **RAW_LOCAL_FS_OPTIONS
        ).parquet(staging_dir.path)
        return staging_dir

    def _publish(self, staging_dir: Location, day: str, prefix: str) -> None:
        # Name directories by timestamp so that multiple jobs can write concurrently.
        (self._root / f"point_date={day}").make_folder()
        (staging_dir / f"point_date={day}").move_to(
            self._folder(day, f"{prefix}={time.time_ns()}")
        )

    def _append(self, points: DataFrame) -> None:
        staging_dir = self._stage(points, self._points_per_write)
        for partition in staging_dir.names("point_date=*"):
            self._publish(staging_dir, partition.removeprefix("point_date="), "write")
        staging_dir.remove_if_own()

    def _replace(
        self, dirs_by_date: dict[str, set[str]], expired_dates: set[str]
    ) -> None:
        """Replace each date's directories with a compacted one, or with a tombstone if expired."""
        retained_dirs = {
            day: names
            for day, names in dirs_by_date.items()
            if day not in expired_dates
        }
        latest_df = _group_by_field(self._read(retained_dirs)).agg(
            F.max(_versioned_value()).alias("winner")
        )
        values_df = latest_df.select(*POINT_KEY, "field", "winner.*")
        compacted_df = values_df.groupBy(*POINT_KEY, *_VERSION_COLUMNS).agg(
            _collect_field_map()
        )
        staging_dir = self._stage(
            compacted_df.repartitionByRange(utc_date(col("point_time")), *POINT_KEY)
        )

        _, superseded_dirs = self._folders()
        for day, names in dirs_by_date.items():
            manifest = "\n".join(sorted(names | superseded_dirs[day]))
            (staging_dir / f"point_date={day}/{_REPLACES_MARKER}").write_bytes(
                manifest.encode()
            )
            self._publish(
                staging_dir, day, "expired" if day in expired_dates else "compacted"
            )
        staging_dir.remove_if_own()

    def _sweep(self) -> None:
        """Delete this process's superseded directories and any tombstones no longer needed."""
        for day, names in self._folders()[1].items():
            for name in names:
                self._folder(day, name).remove_if_own()
            remaining_names = (self._root / f"point_date={day}").names("*=*")
            if all(name.startswith("expired=") for name in remaining_names):
                for name in remaining_names:
                    self._folder(day, name).remove_if_own()


def _is_write_dir(name: str) -> bool:
    return name.startswith("write=")


def _is_compacted(names: set[str]) -> bool:
    return len(names) == 1 and not any(map(_is_write_dir, names))
