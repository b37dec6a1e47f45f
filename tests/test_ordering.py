"""Test range-partitioned ordering, connected components and salted joins against plain Python."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.building import make_df
from tests.comparing import assert_rows_equal
from tickfold.operators.components import connected_components
from tickfold.operators.ordering import pair_consecutive_rows, with_running_totals
from tickfold.operators.salting import join_salted, salt_bitmask
from tickfold.session import overriding

SCHEMA = "key string, position bigint, amount bigint"


def make_skewed_rows():
    """Return sorted, distinct rows, most of which share one hot key."""
    rng = random.Random(0)
    keys = rng.choices(["", "hot", "other", "é"], [1, 30, 8, 1], k=600)
    return sorted(
        (key, position, rng.randrange(9)) for position, key in enumerate(keys)
    )


@pytest.mark.parametrize("rows_per_range", [1, 25, 10**6])
def test_consecutive_pairs_are_independent_of_range_boundaries(spark, rows_per_range):
    rows = make_skewed_rows()
    duplicated_df = make_df(spark, SCHEMA, rows + rows[::3] + [rows[100]] * 400)
    pairs_df = pair_consecutive_rows(duplicated_df, "key", ["position"], rows_per_range)
    expected = [
        (*row, *previous[1:])
        for previous, row in pairwise(rows)
        if previous[0] == row[0]
    ]
    assert_rows_equal(
        pairs_df.select("key", "position", "amount", "previous.*"), expected
    )


@pytest.mark.parametrize("rows_per_range", [1, 25, 10**6])
def test_running_totals_are_independent_of_range_boundaries(spark, rows_per_range):
    rows = make_skewed_rows()
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        running_totals = list(accumulate(amount for *_, amount in group))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group, running_totals)
        ]
    totals_df = with_running_totals(
        make_df(spark, SCHEMA, rows), "key", ["position"], ["amount"], rows_per_range
    )
    assert_rows_equal(totals_df, expected)


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(20_000).select(
        lit("hot").alias("key"), col("id").alias("position")
    )
    pairs_df = pair_consecutive_rows(df, "key", ["position"], rows_per_range=200)
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = Counter(
            row[0] for row in pairs_df.select(spark_partition_id(), "*").collect()
        )
    assert partition_sizes.total() == 19_999
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_connected_components_handles_long_chains_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [*pairwise(chain), (3, 2), (2, 1), (1, 3), (3, 2), (7, 7)]
    components_df = connected_components(make_df(spark, "one int, other int", edges))
    assert_rows_equal(
        components_df, [(2, 1), (3, 1), *((node, 100) for node in range(101, 140))]
    )


@pytest.mark.parametrize("hub", [0, 150, 299])
def test_connected_components_handles_star_graph_with_any_hub(spark, hub):
    components_df = connected_components(spark.range(300).withColumn("hub", lit(hub)))
    assert_rows_equal(components_df, [(node, 0) for node in range(1, 300)])


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    members_df = spark.range(4000).withColumn("group", (col("id") > 0).cast("int"))
    groups_df = members_df.groupBy("group").agg(
        count("*").alias("size"), salt_bitmask("id")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, shuffle_join_conf):
        joined_df = join_salted(members_df, groups_df, "group", "id")
        partition_ids, group_sizes = zip(
            *joined_df.select(spark_partition_id(), "size").collect()
        )
    assert Counter(group_sizes) == {1: 1, 3999: 3999}
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 3
