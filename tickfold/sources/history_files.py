"""Read and write historical returns as CSV, with one directory per symbol and a header per file.

A file's symbol comes from its nearest `symbol=<URL-encoded name>` ancestor directory, falling back
to the name of its parent directory. Any Hadoop path works; object store credentials come from the
session's `spark.hadoop.*` settings.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    array_union,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    size,
    sort_array,
    struct,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from tickfold.functions.csv_text import is_blank, numeric_cells
from tickfold.operators.frames import get_shuffle_partitions
from tickfold.operators.history import (
    FILE_KEY,
    HISTORY_COLUMNS,
    classify_lines,
    header_aggregates,
    parse_history,
)
from tickfold.storage.files import RAW_LOCAL_FS_OPTIONS, materialize

# Maps each header name in a written history file to its source column.
HEADER_TO_COLUMN = {
    "openReturn": "open_return",
    "closeReturn": "close_return",
    "index": "row_index",
}

# The directory name Spark uses for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def load_history(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    strict: bool = False,
    empty_as: float | None = 0.0,
) -> DataFrame:
    """Load the typed history from the directory or file at `path`; see `history.parse_history`.

    Only strict mode needs line numbers. Non-strict mode finds each file's header field count and
    then parses the files directly, dropping a header of column names as non-numeric.
    """
    if strict:
        return parse_history(read_history_lines(spark, path, symbol), strict, empty_as)
    lines = _scan_lines(spark, path)
    line = col("line")
    header_exprs = {
        "header_fields": size(numeric_cells(line)),
        "header_hash": xxhash64(line),
        "is_named": line.rlike(r'\A"?[A-Za-z]'),
    }
    non_blank_lines = lines.filter(~is_blank(line)).withColumn(
        "serial", monotonically_increasing_id()
    )
    first_per_block = non_blank_lines.groupBy("path", "block_start").agg(
        *(min_by(expr, "serial").alias(name) for name, expr in header_exprs.items())
    )
    first_per_file = first_per_block.groupBy("path").agg(
        *(min_by(name, "block_start").alias(name) for name in header_exprs)
    )
    headers = materialize(
        first_per_file.withColumn("symbol", _parse_symbol_and_file_name(symbol)[0]),
        "history-headers",
    )

    def parse_valid_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        null_line_numbers = dict.fromkeys(
            ("line_no", "header_line_no"), lit(None).cast("bigint")
        )
        joined_df = lines_df.join(headers_df, "path").withColumns(null_line_numbers)
        return classify_lines(joined_df, empty_as).filter(col("verdict") == "kept")

    # A numeric header can be identical to data lines, so drop only one occurrence per file.
    matches_header = xxhash64(line) == col("header_hash")
    data_rows = (
        parse_valid_lines(lines, headers)
        .filter(~matches_header)
        .select(*HISTORY_COLUMNS)
    )
    unnamed_headers = headers.filter(~col("is_named"))
    if unnamed_headers.isEmpty():
        return data_rows
    match_counts = (
        parse_valid_lines(lines, unnamed_headers)
        .filter(matches_header)
        .groupBy("path", *HISTORY_COLUMNS)
        .count()
    )
    repeats = explode(array_repeat(lit(0), col("count").cast("int") - 1))
    return data_rows.union(match_counts.select(*HISTORY_COLUMNS, repeats).drop("col"))


def read_history_lines(
    spark: SparkSession, path: str, symbol: str | None = None
) -> DataFrame:
    """Read the lines of the directory or file at `path`, with line numbers and header metadata.

    `symbol` overrides the symbol derived from the directory names.

    Large files are read in parallel blocks. Each block's line count and first non-blank line
    determine the file's header and the block's starting line number. Block boundaries depend on the
    number of executors at scan time, so the files are scanned once and the lines are materialized.
    """
    block_key = ["path", "block_start"]
    # `serial` values are consecutive within a block.
    scanned = _scan_lines(spark, path).withColumn(
        "serial", monotonically_increasing_id()
    )
    lines = materialize(scanned, "history-lines")
    blocks = lines.groupBy(*block_key).agg(
        count("*").alias("n_lines"),
        F.min("serial").alias("first_serial"),
        *header_aggregates("serial"),
    )
    file_window = Window.partitionBy("path").orderBy("block_start")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lines_before = F.sum("n_lines").over(file_window) - col("n_lines")
    header_exprs = {
        "header_line_no": col("header_line_no") + col("offset"),
        "header_fields": col("header_fields"),
    }
    file_symbol, file_name = _parse_symbol_and_file_name(symbol)
    blocks = blocks.withColumn("offset", lines_before + 1 - col("first_serial")).select(
        *block_key,
        "offset",
        file_symbol.alias("symbol"),
        file_name.alias("file_name"),
        *(
            first(expr, True).over(full_file_window).alias(name)
            for name, expr in header_exprs.items()
        ),
    )
    line_no = (col("serial") + col("offset")).alias("line_no")
    joined_df = lines.join(materialize(blocks, "history-blocks"), block_key)
    return joined_df.select(*FILE_KEY, line_no, "line", *header_exprs)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its `path` and `block_start`, splitting on LF or CRLF but not CR."""
    text = col("value")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        line.alias("line"),
    )


def _parse_symbol_and_file_name(symbol: str | None) -> tuple[Column, Column]:
    """Parse the `path` column into a symbol and a file name relative to the symbol's directory.

    If given, `symbol` overrides the parsed symbol.
    """

    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = unescape(col("path"))
    partition_pattern = r"(?s).*/symbol=([^/]*)/(.*)"
    plain_pattern = r"([^/]*)/([^/]*)\z"
    partition_value = regexp_extract(path, partition_pattern, 1)
    partition_symbol = when(partition_value == _EMPTY_PARTITION, "").otherwise(
        url_decode(unescape(partition_value))
    )
    is_partitioned = path.rlike(partition_pattern)
    path_symbol = when(is_partitioned, partition_symbol).otherwise(
        regexp_extract(path, plain_pattern, 1)
    )
    return (
        path_symbol if symbol is None else lit(symbol),
        when(is_partitioned, regexp_extract(path, partition_pattern, 2)).otherwise(
            regexp_extract(path, plain_pattern, 2)
        ),
    )


def write_history(history: DataFrame, path: str) -> None:
    """Write a typed history as CSV files to the new directory `path`, with nulls as empty cells."""
    sort_columns = ("symbol", "row_index")
    csv_columns = (col(column).alias(name) for name, column in HEADER_TO_COLUMN.items())
    encoded_df = history.withColumn("symbol", url_encode("symbol"))
    partitioned_df = encoded_df.repartitionByRange(
        get_shuffle_partitions(history.sparkSession), *sort_columns
    )
    output_df = partitioned_df.sortWithinPartitions(*sort_columns).select(
        "symbol", *csv_columns
    )
    _partitioned_writer(output_df).csv(path, header=True)


def write_history_lines(
    lines: DataFrame, path: str, bytes_per_file: int = 2**25
) -> None:
    """Write a table of history lines verbatim as files in the new directory `path`.

    Each source file is split into part files named by Spark. Every part starts with the header and
    holds only as many lines as are guaranteed to fit in `bytes_per_file`, which bounds how much of
    one file a task receives.
    """
    line_no, line = col("line_no"), col("line")
    # The reader strips one trailing carriage return, so double it if the line ends with one.
    escaped_line = when(line.endswith("\r"), concat(line, lit("\r"))).otherwise(line)
    entry = struct(line_no, escaped_line.alias("line"))
    layouts = lines.groupBy(*FILE_KEY).agg(
        F.min(when(~is_blank(line), entry)).alias("header"),
        ceil(bytes_per_file / (F.max(octet_length(line)) + 2)).alias("piece_lines"),
    )
    entries = array_union(collect_list(entry), array_compact(array(first("header"))))
    files = (
        lines.join(materialize(layouts, "file-layouts"), list(FILE_KEY))
        .withColumn("piece", floor(line_no / col("piece_lines")))
        .repartitionByRange(
            get_shuffle_partitions(lines.sparkSession), *FILE_KEY, "piece"
        )
        .groupBy(*FILE_KEY, "piece")
        .agg(array_join(sort_array(entries)["line"], "\n").alias("text"))
        .select(url_encode("symbol").alias("symbol"), "text")
    )
    _partitioned_writer(files).option("maxRecordsPerFile", 1).text(path)


def _partitioned_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**RAW_LOCAL_FS_OPTIONS).partitionBy("symbol")
