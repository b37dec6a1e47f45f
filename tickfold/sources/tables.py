"""The five input tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickfold import schemas

TABLE_SCHEMAS = {
    "tick_messages": schemas.MESSAGE_SCHEMA,
    "tick_archive": schemas.ARCHIVED_TICK_SCHEMA,
    "history_lines": schemas.HISTORY_LINE_SCHEMA,
    "daily_returns": schemas.DAILY_RETURN_SCHEMA,
    "point_writes": schemas.POINT_WRITE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory, using its schema in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
