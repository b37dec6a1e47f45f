"""Tests for the quality classifier, including held-out accuracy on synthetic prose and junk."""

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_documents_df,
    generate_text,
    with_extra_columns,
    words,
)
from tickfold.llm.quality import fit_quality_model, score_quality

LABEL_SCHEMA = "doc_id long, quality int"


def example(number):
    """Return prose if `number` is even, otherwise one of three kinds of junk text."""
    tokens = words(80, number)
    junk_texts = (
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join([f"unseen{number}", tokens[0]] * 40),
    )
    return junk_texts[number % 3] if number % 2 else " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        *enumerate(map(example, range(120))),
        (0, example(0)),
        (200, None),
        (None, "x"),
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)]
    labels += [(0, 1), (1, None), (2, 7), (200, 0), (999, 1), (None, 0)]
    extra_columns = ["target", "quality_score"]
    return fit_quality_model(
        with_extra_columns(
            make_df(spark, TEXT_SCHEMA, docs), [*extra_columns, "quality"]
        ),
        with_extra_columns(
            make_df(spark, LABEL_SCHEMA, labels), [*extra_columns, "text"]
        ),
        steps=80,
    )


def scores(model, texts):
    return model.probabilities(model.bags(pa.array(texts, pa.string())))


def test_separates_held_out_junk_from_prose(model):
    doc_ids = np.arange(1000, 1200)
    assert (
        (scores(model, map(example, doc_ids.tolist())) >= 0.7) == (doc_ids % 2 == 0)
    ).all()


def test_score_is_softmax_of_mean_embedding_logits(model):
    texts = [example(2) + example(3)]
    mean_embedding = np.mean(
        [
            model.embeddings[bag.rows].mean(axis=0)
            for bag in model.bags(pa.array(texts))
        ],
        0,
    )
    exp_logits = np.exp(model.weights @ mean_embedding + model.biases)
    assert scores(model, texts) == pytest.approx(
        [exp_logits[1] / exp_logits.sum()], abs=1e-4
    )


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["a", None, "é😀", "", example(1), "b c", example(2)]
    assert scores(model, texts).tolist() == [scores(model, [text])[0] for text in texts]


def test_long_text_is_scored_without_truncation(model):
    prefix = generate_text(3000, "start")
    full_score, prefix_score = scores(
        model, [prefix + " | ".join(words(200_000, "end")), prefix]
    )
    assert full_score < 0.3 < prefix_score


def test_scores_null_empty_and_duplicate_rows(spark, model):
    docs_df = make_df(
        spark, TEXT_SCHEMA, [(1, None), (2, ""), (None, example(4)), (None, example(4))]
    )
    scored_df = score_quality(with_extra_columns(docs_df, ["quality_score"]), model)
    assert scored_df.columns == ["doc_id", "text", "quality_score"]
    prose_score, duplicate_score, null_score, empty_score = (
        row.quality_score for row in scored_df.orderBy("doc_id").collect()
    )
    assert prose_score == duplicate_score > 0.7 and 0 <= null_score == empty_score <= 1


def test_training_sample_respects_max_bytes_without_truncating_texts(spark):
    texts = [letter * 100 for letter in "abcde"] + ["f" * 1000]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(len(texts))]
    )
    model = fit_quality_model(
        make_documents_df(spark, texts), labels_df, max_bytes=299, steps=3
    )
    *input_scores, unseen_score = scores(
        model, [text[:100] for text in [*texts, "z" * 100]]
    )
    assert (
        sum(score > unseen_score for score in input_scores) == 2
        and input_scores[-1] == unseen_score
    )


def test_empty_training_data_gives_neutral_scores(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert scores(model, ["anything", None]).tolist() == [0.5, 0.5]
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
