"""Salted joins that spread the rows of a skewed join key across many tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    explode,
    lit,
    pmod,
    sequence,
)

_SALT_BUCKETS = 64


def salt_bucket(hash_col: str) -> Column:
    """Assign each row to a salt bucket by hashing `hash_col`."""
    return pmod(F.hash(hash_col), lit(_SALT_BUCKETS)).alias("salt")


def salt_bitmask(hash_col: str) -> Column:
    """Aggregate the salt buckets that occur in a group into the bitmask `salts`."""
    salt_bit = call_function("shiftleft", lit(1).cast("long"), salt_bucket(hash_col))
    return bit_or(salt_bit).alias("salts")


def join_salted(
    members: DataFrame,
    groups: DataFrame,
    join_key: str,
    hash_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `members` to `groups`, which must have one row per key and a `salt_bitmask` column.

    Each group row is replicated only for the salts it uses, so at most once per member.
    """
    all_salts = sequence(lit(0), lit(_SALT_BUCKETS - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get("salts", salt) == 1)
    salted_groups = groups.withColumn("salt", explode(used_salts)).drop("salts")
    return (
        members.select("*", salt_bucket(hash_col))
        .join(salted_groups, [join_key, "salt"], how)
        .drop("salt")
    )
