"""Tests for column expressions: numbers, timestamps, CSV cells, distinct counts and moments."""

from datetime import UTC, date, datetime
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tickfold.functions.clock import HOUR, floor_time, parse_utc, utc_date, utc_midnight
from tickfold.functions.counting import count_distinct_in_bucket, id_bucket
from tickfold.functions.csv_text import numeric_cells
from tickfold.functions.moments import Moments
from tickfold.functions.numbers import parse_decimal, simple_return


def assert_expression_results(spark, data_type, expression, cases):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert (
        dict(collect_rows(input_df.select("value", expression(col("value"))))) == cases
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1E-3": 0.001,
        "1e-999": 0.0,
    }
    invalid_inputs = ["", " ", ".", "1e", "1e999", "NaN", "Infinity"]
    invalid_inputs += ["1d", "0x1p3", "1,5", "1\n", "١", None]
    assert_expression_results(
        spark, "string", parse_decimal, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_simple_return_is_null_unless_finite(spark):
    pairs = [
        (110.0, 100.0),
        (1.0, -2.0),
        (1.0, 0.0),
        (nan, 1.0),
        (inf, 1.0),
        (1e308, 1e-308),
    ]
    prices_df = make_df(spark, "current double, previous double", pairs)
    returns_df = prices_df.select(simple_return(col("current"), col("previous")))
    assert_rows_equal(returns_df, [(0.1,), (-1.5,), *[(None,)] * 4])


def test_parse_utc_accepts_only_valid_timestamps_in_exact_format(spark):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    valid_inputs = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1969-12-31 00:00:00"]
    invalid_inputs = ["2023-02-29 00:00:00", "2024-03-06 24:00:00"]
    invalid_inputs += ["2024-03-06T09:30:00", "2024-3-6 9:30:00"]
    invalid_inputs += [
        "2024-03-06 09:30:60",
        "2024-03-06 09:30:00.5",
        " 2024-03-06 09:30:00",
        "2024-03-06",
    ]
    valid_cases = {text: datetime.fromisoformat(f"{text}Z") for text in valid_inputs}
    assert_expression_results(
        spark, "string", parse_utc, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_time_truncation_uses_utc_for_pre_epoch_timestamps(spark):
    timestamp = lit(datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC))
    columns = (
        floor_time(timestamp, HOUR),
        utc_date(timestamp),
        utc_midnight(utc_date(timestamp)),
    )
    result_df = spark.range(1).select(*columns)
    midnight = datetime(1969, 12, 31, tzinfo=UTC)
    assert collect_rows(result_df) == [
        (midnight.replace(hour=23), date(1969, 12, 31), midnight)
    ]


def test_csv_quoting_applies_only_to_whole_cells(spark):
    cases = {
        "1,,3,": ["1", "", "3", ""],
        '"1",""," 2"': ["1", "", " 2"],
        '1,"a,b","say ""x"", y"': ["1", '"', '"'],
        '1"2,3': ['1"2', "3"],
    }
    assert_expression_results(spark, "string", numeric_cells, cases)


def test_bucketed_distinct_count_is_exact(spark):
    ids = [
        0,
        0,
        63,
        64,
        64,
        -1,
        -64,
        -65,
        2**63 - 1,
        -(2**63),
        *range(200, 400),
        *range(300, 500),
    ]
    ids += [2**16 - 1, 2**16, 2**16, 2**17, -(2**16)]
    buckets = make_df(spark, "id bigint", zip(ids)).groupBy(id_bucket("id"))
    total_df = buckets.agg(count_distinct_in_bucket("id").alias("n")).agg(F.sum("n"))
    assert total_df.first()[0] == len(set(ids))


def statistic_columns(moments):
    return (
        moments.n,
        moments.mean,
        moments.std,
        moments.ratio,
        moments.skewness,
        moments.kurtosis,
    )


def test_moments_handle_small_constant_and_null_groups(spark):
    groups = {
        "usual": [0.01, 0.0, -0.02, 0.03, None],
        "equal": [0.1] * 7,
        "one": [0.5],
        "none": [None],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    grouped = make_df(spark, "name string, value double", rows).groupBy("name")
    std = (13 / 3) ** 0.5 / 100
    expected = [
        ("usual", 4, 0.005, std, 0.005 / std, 0.0, -194 / 169),
        ("equal", 7, 0.1, 0.0, None, None, None),
        ("one", 1, 0.5, None, None, None, None),
        ("none", 0, None, None, None, None, None),
    ]
    assert_rows_equal(
        grouped.agg(*statistic_columns(Moments.of_group("value"))), expected
    )


thousandths = st.lists(st.integers(-1000, 1000).map(lambda n: n / 1000), max_size=12)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(left=thousandths, right=thousandths)
def test_merged_moments_match_moments_of_combined_values(spark, left, right):
    values = np.array([*left, *right, 0.25, -0.5])
    rows = [(value, None) for value in values[: len(left)]]
    rows += [(None, value) for value in values[len(left) :]]
    partial_aggs = (
        Moments.of_group(column).pack().alias(column) for column in ("left", "right")
    )
    packed_df = make_df(spark, "left double, right double", rows).agg(*partial_aggs)
    merged = Moments.unpack("left").merge(Moments.unpack("right"))

    z_scores = (values - values.mean()) / values.std()
    mean, std = values.mean(), values.std(ddof=1)
    expected = (
        len(values),
        mean,
        std,
        mean / std,
        (z_scores**3).mean(),
        (z_scores**4).mean() - 3,
    )
    assert tuple(packed_df.select(*statistic_columns(merged)).first()) == pytest.approx(
        expected, abs=1e-9
    )
