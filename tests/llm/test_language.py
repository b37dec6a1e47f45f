"""Tests for language identification, using brute-force segmentation and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tickfold.llm.language import (
    LanguageModel,
    Vocabulary,
    WordLikelihoodCache,
    fit_language_model,
    identify_language,
)
from tickfold.llm.vocabularies import vocabulary_path

LABELLED_SCHEMA = "lang string, text string"
PIECES = [" a", " ab", "ab", "ba", "bab", "aa", "é", "éa"]
PIECES_BY_ID = sorted(
    {piece.encode() for piece in PIECES} | {bytes([byte]) for byte in range(256)}
)


def segmentations(remaining):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES_BY_ID):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail] for tail in segmentations(remaining[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(60, seed, lang))
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "no language"), ("de", None), ("en", ""), *[rows[0]] * 50]
    vocabulary = Vocabulary.from_sentencepiece(vocabulary_path("piece_bpe_32k.model"))
    labelled_df = with_extra_columns(
        make_df(spark, LABELLED_SCHEMA, rows), ["language", "word", "count"]
    )
    return fit_language_model(labelled_df, vocabulary, documents_per_language=20)


def test_forward_algorithm_sums_over_all_segmentations():
    log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(PIECES_BY_ID)), size=2)
    ).T
    words = ["a", "abababab", "x", "aaéaab", "中"]
    expected = [
        np.logaddexp.reduce(
            [
                log_probs[piece_ids].sum(axis=0)
                for piece_ids in segmentations(f" {word}".encode())
            ]
        )
        for word in words
    ]
    model = LanguageModel(Vocabulary.of(PIECES), ("one", "other"), log_probs)
    assert model.log_likelihoods(pa.array(words)) == pytest.approx(np.array(expected))


def test_single_em_iteration_matches_expected_piece_counts(spark):
    counts = np.full(len(PIECES_BY_ID), 0.05)
    for word in ("abab", "abab", "éab"):
        word_segmentations = list(segmentations(f" {word}".encode()))
        likelihoods = np.array(
            [len(PIECES_BY_ID) ** -len(piece_ids) for piece_ids in word_segmentations]
        )
        for piece_ids, posterior in zip(
            word_segmentations, likelihoods / likelihoods.sum()
        ):
            np.add.at(counts, piece_ids, posterior)
    labelled_df = make_df(spark, LABELLED_SCHEMA, [("x", "Abab, éab 7 abab")])
    model = fit_language_model(labelled_df, Vocabulary.of(PIECES), iterations=1)
    assert np.exp(model.log_probabilities[:, 0]) == pytest.approx(counts / counts.sum())


def test_short_held_out_texts_are_identified(model):
    languages = list(SYLLABLES) * 100
    texts = [
        generate_text(4, f"held out {seed}", lang)
        for seed, lang in enumerate(languages)
    ]
    assert model.predict(pa.array(texts))[0].to_pylist() == languages


def test_long_texts_and_words_are_scored_without_truncation(model):
    texts = [
        generate_text(20_000, 0, "en") + generate_text(200_000, 0, "de"),
        "the " + "ciónado" * 2000,
    ]
    languages, scores = model.predict(pa.array(texts))
    assert languages.to_pylist() == ["de", "es"] and scores.tolist() == [1, 1]


@pytest.mark.parametrize("max_bytes", [0, 3000, 10**9])
def test_cache_preserves_scores_and_stops_growing_when_full(model, max_bytes):
    cache = WordLikelihoodCache(model, max_bytes)
    seen_words = set()
    for seed in (0, 1, 2, 3, 3, 0):
        words = pa.array(generate_text(200, seed).split(), pa.large_string()).unique()
        assert np.array_equal(cache(words), model.log_likelihoods(words))
        seen_words.update(words.to_pylist())
    first_batch_size = len(set(generate_text(200, 0).split()))
    assert (
        len(cache.words)
        == {0: 0, 3000: first_batch_size, 10**9: len(seen_words)}[max_bytes]
    )


def test_texts_without_letters_are_undetermined(spark, model):
    german_row = (None, generate_text(50, 0, "de"))
    docs = make_df(
        spark,
        TEXT_SCHEMA,
        [(1, None), (2, ""), (3, "12 ² — 😀"), german_row, german_row],
    )
    result_df = identify_language(with_extra_columns(docs, ["lang_pred"]), model).drop(
        "text"
    )
    assert_rows_equal(
        result_df, [(1, "und", 0), (2, "und", 0), (3, "und", 0), *[(None, "de", 1)] * 2]
    )


def test_ties_resolve_to_first_language():
    model = LanguageModel(Vocabulary.of([]), ("a", "b"), np.full((256, 2), -5.0))
    languages, scores = model.predict(pa.array(["text"]))
    assert (languages[0].as_py(), scores[0]) == ("a", 0.5)


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []), Vocabulary.of([]))
    assert_rows_equal(
        identify_language(make_documents_df(spark, ["text"]), model),
        [(0, "text", "und", 0)],
    )
    assert identify_language(make_documents_df(spark, []), model).isEmpty()
