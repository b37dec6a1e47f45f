"""Deduplication within an aggregation, without an extra shuffle.

`distinct` shuffles every row and spreads each group across partitions, so the aggregation that
follows needs a second shuffle. Instead, each task collects a group's distinct ids while it
aggregates. Adding `id_bucket` to the grouping key bounds the size of that set and distributes a
skewed group over many tasks. Ids are mostly sequential, so a group spans few buckets and summing
over them is cheap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import collect_set, pmod, shiftright, size

_BUCKET_BITS = 16


def id_bucket(id_column: str) -> Column:
    """Return the bucket number of an id. Each bucket covers 65,536 consecutive ids."""
    return shiftright(id_column, _BUCKET_BITS)


def bucket_bitmap(id_column: str) -> Column:
    """Aggregate function: collect the distinct offsets of a group's ids in their shared `id_bucket`."""
    return collect_set(pmod(id_column, 2**_BUCKET_BITS).cast("int"))


def count_distinct_in_bucket(id_column: str) -> Column:
    """Aggregate function: count the distinct ids in a group whose rows share one `id_bucket`."""
    return size(bucket_bitmap(id_column))
