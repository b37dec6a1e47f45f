"""Run NumPy kernels over the texts of a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 2**21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A kernel takes the input columns of a batch and returns the output columns.
Kernel = Callable[..., Sequence[pa.Array | np.ndarray | list]]


def map_batches(df: DataFrame, kernel: Kernel, schema: str | StructType) -> DataFrame:
    """Apply `kernel` to batches of roughly `BATCH_BYTES`, measured on the last column.

    Also lowers Spark's Arrow batch size limit to `BATCH_BYTES` for the session, unless it is
    already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in schema]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                columns = [
                    (
                        column.cast(dtype)
                        if isinstance(column, pa.Array)
                        else pa.array(column, dtype)
                    )
                    for column, dtype in zip(
                        kernel(*chunk.columns), arrow_types, strict=True
                    )
                ]
                yield pa.record_batch(columns, names)
                # Arrow's memory pool would otherwise retain freed memory that NumPy cannot reuse.
                pa.default_memory_pool().release_unused()

    last_col, last_dtype = df.dtypes[-1]
    sanitized_df = (
        df.withColumn(last_col, make_valid_utf8(last_col))
        if last_dtype == "string"
        else df
    )
    return sanitized_df.mapInArrow(process_partition, schema)


def with_kernel_columns(
    df: DataFrame, source_col: Column | str, kernel: Kernel, added_ddl: str
) -> DataFrame:
    """Add the columns defined by `added_ddl`, which `kernel` computes per row from `source_col`."""
    added_schema = StructType.fromDDL(added_ddl)
    added_names = {name.lower() for name in added_schema.names}
    passthrough_cols = {
        f"_{i}": name
        for i, name in enumerate(df.columns)
        if name.lower() not in added_names
    }
    # Temporarily rename columns by position so that the caller's column names cannot conflict.
    positional_names = [f"_{i}" for i in range(len(df.columns) + 1)]
    source_col = col(source_col) if isinstance(source_col, str) else source_col
    input_df = (
        df.select("*", source_col)
        .toDF(*positional_names)
        .select(*passthrough_cols, positional_names[-1])
    )
    schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)
    output_df = map_batches(
        input_df, lambda *cols: [*cols[:-1], *kernel(cols[-1])], schema
    )
    return output_df.toDF(*passthrough_cols.values(), *added_schema.names)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    last_col = batch.columns[-1]
    length_fn = (
        pc.list_value_length if pa.types.is_list(last_col.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(last_col).fill_null(0).to_numpy(), dtype=np.int64)
    total_size = end_offsets.max(initial=0)
    target_offsets = np.linspace(
        0, total_size, max(1, round(total_size / BATCH_BYTES)), endpoint=False
    )
    split_points = np.unique(
        [*np.searchsorted(end_offsets, target_offsets), len(batch)]
    )
    return (batch.slice(start, stop - start) for start, stop in pairwise(split_points))
