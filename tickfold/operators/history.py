"""Parse CSV lines into a typed return history, rejected lines and an audit summary.

The functions take *lines with header metadata*: `symbol`, `file_name`, `line_no` and `line`, plus
the `header_line_no` and `header_fields` of the line's file. `join_headers` builds this input from a
table of lines, and `tickfold.sources.history_files.read_history_lines` builds it from files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    format_string,
    get,
    inline,
    lit,
    min_by,
    raise_error,
    size,
    struct,
    when,
)

from tickfold.functions.counting import count_distinct_in_bucket, id_bucket
from tickfold.functions.csv_text import is_blank, numeric_cells
from tickfold.functions.numbers import parse_decimal
from tickfold.operators.frames import with_columns_evaluated_once
from tickfold.operators.ordering import ROWS_PER_RANGE, with_running_totals
from tickfold.schemas import SIDES
from tickfold.storage.files import materialize

FILE_KEY = ("symbol", "file_name")
HISTORY_COLUMNS = ("symbol", "open_return", "close_return", "row_index")

_ROW_INDEX_PATTERN = r"\A[0-9]{1,18}\z"


def header_aggregates(position_col: str) -> list[Column]:
    """Return aggregates that locate the header: the first non-blank line by `position_col`."""
    line = col("line")
    non_blank_position = when(~is_blank(line), col(position_col))
    return [
        F.min(non_blank_position).alias("header_line_no"),
        min_by(size(numeric_cells(line)), non_blank_position).alias("header_fields"),
    ]


def join_headers(lines_df: DataFrame) -> DataFrame:
    """Join each history line with its file's header metadata.

    Spark broadcasts the headers if their materialized size allows it, and otherwise splits the
    skewed join partitions of unusually long files.
    """
    headers_df = lines_df.groupBy(*FILE_KEY).agg(*header_aggregates("line_no"))
    return lines_df.join(materialize(headers_df, "history-headers"), list(FILE_KEY))


def classify_lines(lines_df: DataFrame, empty_as: float | None = 0.0) -> DataFrame:
    """Parse each line into typed columns and add its validation status as `verdict`.

    The verdict is 'skipped' for headers and blank lines, 'field_count' if the field count differs
    from the header's or is less than two, 'bad_number' if a return is neither empty nor a finite
    number, and otherwise 'kept'. Fields are read by position: open return, close return, index.
    Empty returns are filled with `empty_as` and counted in `n_empty`.
    """
    line = col("line")
    return_cells = {side: get("cells", position) for position, side in enumerate(SIDES)}
    index_cell = get("cells", len(SIDES))
    split_df = with_columns_evaluated_once(lines_df, {"cells": numeric_cells(line)})
    parsed_df = with_columns_evaluated_once(
        split_df, {side: parse_decimal(return_cells[side]) for side in SIDES}
    )

    n_fields = size("cells")
    is_malformed = {
        side: (return_cells[side] != "") & col(side).isNull() for side in SIDES
    }
    verdict = (
        when(is_blank(line) | (col("line_no") == col("header_line_no")), "skipped")
        .when(
            (n_fields != col("header_fields")) | (n_fields < len(SIDES)), "field_count"
        )
        .when(is_malformed["open"] | is_malformed["close"], "bad_number")
        .otherwise("kept")
    )
    return parsed_df.select(
        *lines_df.columns,
        verdict.alias("verdict"),
        n_fields.alias("n_fields"),
        sum((return_cells[side] == "").cast("int") for side in SIDES).alias("n_empty"),
        *(coalesce(side, lit(empty_as)).alias(f"{side}_return") for side in SIDES),
        when(index_cell.rlike(_ROW_INDEX_PATTERN), index_cell.try_cast("bigint")).alias(
            "row_index"
        ),
    )


def parse_history(
    lines_df: DataFrame, strict: bool = False, empty_as: float | None = 0.0
) -> DataFrame:
    """Return the valid lines as `HISTORY_COLUMNS`, without deduplicating.

    If `strict`, a non-numeric return fails the job with an error that gives its location. Lines
    with the wrong field count are dropped in either mode.
    """
    verdict = col("verdict")
    is_valid = verdict == "kept"
    if strict:
        error_message = format_string(
            "non-numeric return in %s, %s, line %d", *FILE_KEY, "line_no"
        )
        is_valid = when(verdict == "bad_number", raise_error(error_message)).otherwise(
            is_valid
        )
    return classify_lines(lines_df, empty_as).filter(is_valid).select(*HISTORY_COLUMNS)


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines that `parse_history` drops, with their location and rejection reason."""
    rejected_df = classify_lines(lines_df).filter(
        ~col("verdict").isin("kept", "skipped")
    )
    reason = col("verdict").alias("reason")
    return rejected_df.select(
        *FILE_KEY, "line_no", reason, "n_fields", "header_fields", "line"
    )


def audit_folders(lines_df: DataFrame) -> DataFrame:
    """Summarize per symbol what a load would keep, reject and fill, and how much its files overlap.

    `n_overlap` counts the valid lines that duplicate the index of another valid line.
    """
    verdict = col("verdict")
    is_file = col("file_name").isNotNull()
    is_valid = verdict == "kept"
    counts = {
        "n_kept": count_if(is_valid),
        "n_field_count": count_if(verdict == "field_count"),
        "n_bad_number": count_if(verdict == "bad_number"),
        "n_zero_filled": F.sum(when(is_valid, col("n_empty")).otherwise(0)),
    }
    # Parse each line once, then explode it to aggregate both by file and by index.
    grouping_keys = array(
        struct("file_name", lit(None).alias("index")),
        struct(
            lit(None).alias("file_name"),
            when(is_valid, col("row_index")).alias("index"),
        ),
    )
    partial_counts_df = (
        classify_lines(lines_df)
        .select("symbol", "verdict", "n_empty", inline(grouping_keys))
        .groupBy("symbol", "file_name", id_bucket("index"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (F.count("index") - count_distinct_in_bucket("index")).alias("n_overlap"),
        )
    )
    audit_df = partial_counts_df.groupBy("symbol").agg(
        count_if(is_file).alias("n_files"),
        count_if(is_file & (col("n_kept") == 0)).alias("n_empty_files"),
        *(F.sum(when(is_file, col(name))).alias(name) for name in counts),
        F.sum("n_overlap").alias("n_overlap"),
    )
    return audit_df.withColumn("strict_ok", col("n_bad_number") == 0)


def number_newest_first(
    lines_df: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Number each symbol's valid lines from 1, ordered by descending index with nulls last.

    Ties are broken by descending file name and line number. The latest n returns are those with
    `position` <= n.
    """
    order_cols = ("row_index", "file_name", "line_no")
    columns = ("row_index", "open_return", "close_return", "file_name", "line_no")
    valid_df = (
        classify_lines(lines_df)
        .filter(col("verdict") == "kept")
        .select("symbol", *columns)
    )
    history_df = materialize(valid_df, "kept-history").withColumn("lines", lit(1))
    cumulative_df = with_running_totals(
        history_df, "symbol", order_cols, ["lines"], rows_per_range
    )
    position = col("total_lines") - col("running_lines") + 1
    return cumulative_df.select("symbol", position.alias("position"), *columns)
