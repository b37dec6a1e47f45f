"""Tests for secret scanning. All credentials are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import generate_text, with_extra_columns
from tickfold.llm.secret_scan import (
    DecisionForest,
    load_common_words,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from tickfold.llm.vocabularies import vocabulary_path

FILE_SCHEMA = "doc_id long, path string, text string"
KINDS = 7


def file(number):
    """Return a file row with one candidate, which is a true secret if `number % KINDS < 2`."""
    rng = random.Random(number)
    hex_token = "".join(rng.choices("0123456789abcdef", k=40))
    alphanumeric_token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=24)
    )
    joined_words = "".join(
        rng.sample(["government", "information", "different", "company", "public"], 3)
    )
    path, line = [
        ("app/settings.env", f'token = "{hex_token}"'),
        ("app/settings.env", alphanumeric_token),
        ("app/settings.env", f'checksum = "{hex_token}"'),
        ("tests/fixture.env", f'token = "{hex_token}"'),
        ("app/settings.env", f'token = "{"x" * 40}"'),
        ("app/settings.env", 'token = "your_token_here"'),
        ("app/settings.env", joined_words),
    ][number % KINDS]
    return number, path, f"see {line} then go"


@pytest.fixture(scope="module")
def model(spark):
    candidates_df = find_candidates(make_df(spark, FILE_SCHEMA, map(file, range(400))))
    label = when(col("doc_id") > 10, col("doc_id") % KINDS < 2)
    labelled_df = with_extra_columns(
        candidates_df.withColumn("is_secret", label), ["label", "features"]
    )
    return fit_secret_model(
        labelled_df, load_common_words(vocabulary_path("byte_bpe_50k.json"))
    )


def test_filters_held_out_false_positives(spark, model):
    doc_ids = range(1000, 1210)
    findings_df = scan_secrets(make_df(spark, FILE_SCHEMA, map(file, doc_ids)), model)
    assert_rows_equal(
        findings_df.select("doc_id"),
        [(doc_id,) for doc_id in doc_ids if doc_id % KINDS < 2],
    )


def test_scan_plan_has_no_python_udfs(spark, model, capsys):
    scan_secrets(make_df(spark, FILE_SCHEMA, [file(0)]), model).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "UDF" not in plan


def test_candidate_offsets_use_code_points_in_edge_case_rows(spark, model):
    key = "Zx81Qm0pLr7Vt2Ys5Kd9Hb3W"
    long_token = "A9" * 100_000
    text = f"😀é pw=hunter2!x key:{key} {'short words ' * 50_000}{long_token}"
    rows = [
        *[(None, None, text)] * 2,
        (1, "a", None),
        (2, "a", ""),
        (3, "a", generate_text(3, 0)[:15]),
    ]
    files_df = with_extra_columns(
        make_df(spark, FILE_SCHEMA, rows), ["secret", "hits", "end", "probability"]
    )
    expected = [
        (text.index(secret), text.index(secret) + len(secret), secret)
        for secret in ("hunter2!x", key, long_token)
    ]
    assert_rows_equal(
        find_candidates(files_df).select("start", "end", "secret"), expected
    )
    assert (key,) in collect_rows(
        scan_secrets(files_df, model, threshold=0).select("secret")
    )


def test_forest_column_expression_matches_mllib_model(spark):
    points = np.random.default_rng(0).normal(size=(300, 3))
    rows = [(point.tolist(), float(point[0] * point[1] > point[2])) for point in points]
    points_df = make_df(spark, "x array<double>, label double", rows)
    train_df = points_df.withColumn("features", array_to_vector("x"))
    mllib_model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=0).fit(train_df)
    probability_diff = (
        DecisionForest.of(spark, mllib_model).probability(col("x"))
        - vector_to_array("probability")[1]
    )
    assert (
        mllib_model.transform(train_df).agg(F.max(F.abs(probability_diff))).first()[0]
        < 1e-12
    )


def test_empty_training_data_keeps_all_candidates(spark):
    empty_df = make_df(spark, FILE_SCHEMA, [])
    model = fit_secret_model(
        find_candidates(empty_df).withColumn("is_secret", lit(True))
    )
    assert_rows_equal(
        scan_secrets(make_df(spark, FILE_SCHEMA, [file(6)]), model).select(
            "probability"
        ),
        [(1.0,)],
    )
    assert scan_secrets(empty_df, model).isEmpty()
