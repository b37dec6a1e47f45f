"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tickfold.llm.pii import find_personal_data, fit_span_classifier, mask_personal_data
from tickfold.llm.pii_labelers import estimate_accuracies
from tickfold.llm.pii_patterns import CANDIDATE_KINDS, find_base_spans


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_base_spans(text):
    """Yield (kind, start, end) for each base pattern match. Unoptimized reference implementation."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


FRAGMENTS = [
    *"a@.+- (0é😀",
    "b.c",
    "1.2.",
    "255",
    "256.",
    "+1 ",
    "55501",
    "4111111111111111",
    "٣",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_implementation(text):
    assert list(find_base_spans(text)) == list(reference_base_spans(text))


@pytest.mark.parametrize("kind", CANDIDATE_KINDS, ids=lambda kind: kind.name)
@settings(derandomize=True, deadline=None)
@given(data=st.data())
def test_hint_regex_accepts_every_candidate_pattern_match(kind, data):
    # Hypothesis cannot generate text from lookarounds alone, so rewrite them as consuming groups.
    unguarded_pattern = re.sub(r"\(\?=\[[^]]*\]\)", "", kind.pattern)
    consuming_pattern = re.sub(r"\(\?<?=", "(?:", unguarded_pattern)
    text_strategy = st.from_regex(
        consuming_pattern, alphabet=st.characters(codec="utf-8")
    )
    text = data.draw(text_strategy.filter(lambda text: re.search(kind.pattern, text)))
    assert pc.match_substring_regex(text, kind.hint).as_py()


def generate_labelled_sentences(seed):
    """Return sentences paired with the (kind, text) spans the classifier should detect."""
    rng = random.Random(seed)
    digits = f"{rng.randrange(201, 660)}", f"{rng.randrange(1000, 9999)}"
    name = f"{rng.choice(['Mary', 'Klaus', 'Juan'])} {rng.choice(['Smith', 'Müller', 'Dupont'])}"
    positives = [
        ("name", "we met {} there", name),
        ("name", "ask Dr. {} today", generate_text(1, seed).title() + "son"),
        ("phone_number", "call {} now", "({}) 555-{}".format(*digits)),
        ("national_id", "her number is {}.", "{}-12-{}".format(*digits)),
        ("address", "he lives at {} now", f"{digits[0]} Maple Street"),
        ("birth_date", "born on {} here", f"19{digits[0][:2]}-03-14"),
        ("masked_email", "write to {} please", f"user{seed} [at] example [dot] com"),
        ("iban", "pay to {} soon", "DE89 3704 0044 0532 0130 00"),
        ("card_number", "in 2019 {} was used", "4111111111111111"),
    ]
    negatives = [
        "order {}-555-{}".format(*digits),
        "the General Public License",
        "as of 2020-03-14",
    ]
    negatives += [
        "page 12 Chapter Seven",
        "id 4111111111111112",
        generate_text(2, seed).title(),
    ]
    return [
        (template.format(value), [(kind, value)]) for kind, template, value in positives
    ] + [(text, []) for text in negatives]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        text for seed in range(40) for text, _ in generate_labelled_sentences(seed)
    ]
    return fit_span_classifier(
        with_extra_columns(
            make_documents_df(spark, [*texts, None, ""]), ["kind", "count"]
        )
    )


def test_detects_held_out_spans_without_false_positives(classifier):
    texts, expected = zip(
        *(
            case
            for seed in range(100, 120)
            for case in generate_labelled_sentences(seed)
        )
    )
    spans = classifier.spans(pa.array(texts))
    actual = [
        [(kind, text[start:end]) for kind, start, end in text_spans]
        for text, text_spans in zip(texts, spans)
    ]
    assert actual == list(expected)


@pytest.mark.parametrize(
    "address", ["john at example.com", "jo at bücher-é.example.org"]
)
def test_obfuscated_email_is_candidate_regardless_of_surrounding_text(
    classifier, address
):
    # The email addresses are synthetic.
    texts = pa.array(
        [f"write to {address} please{suffix}" for suffix in ("", " on the dot of ten")]
    )
    zero_threshold_classifier = replace(classifier, threshold=0)
    assert (
        zero_threshold_classifier.spans(texts)
        == [[("masked_email", 9, 9 + len(address))]] * 2
    )


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    accuracy_draws, coverage_draws = rng.random((2, len(true_labels), 4))
    votes = np.where(accuracy_draws < accuracies, true_labels, -true_labels) * (
        coverage_draws < 0.6
    )
    estimated = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.7)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_detects_spans_at_end_of_long_text(classifier):
    prefix = (
        "a" * 300_000
        + " "
        + "7" * 300_000
        + " "
        + "1." * 5
        + "0" * 5000
        + " "
        + "@" * 1000
    )
    spans = classifier.spans(pa.array([f"{prefix} é😀 x@y.z"]))[0]
    assert [span.kind for span in spans] == ["ip", "email"] and spans[1].start == len(
        prefix
    ) + 4


def test_masking_handles_nulls_duplicates_and_overlapping_spans(spark, classifier):
    overlapping_row = (None, "to 1.2.3.4@mail.example, +1 (201) 555-0100!")
    rows = [(1, None), (2, ""), (3, "clean"), overlapping_row, overlapping_row]
    docs_df = with_extra_columns(make_df(spark, TEXT_SCHEMA, rows), ["pii_spans"])
    masked_df = mask_personal_data(docs_df, classifier).select("doc_id", "text")
    assert_rows_equal(masked_df, [*rows[:3], *[(None, "to [EMAIL], [PHONE]!")] * 2])
    kinds_df = find_personal_data(docs_df, classifier).select("pii_spans.kind")
    assert_rows_equal(kinds_df, [([],)] * 3 + [(["email", "ip", "phone"],)] * 2)


def test_empty_training_data_falls_back_to_prior_accuracies(spark):
    classifier = fit_span_classifier(make_documents_df(spark, []))
    assert classifier.spans(pa.array(["Dear Mary Smith"])) == [[("name", 5, 15)]]
    assert mask_personal_data(make_documents_df(spark, []), classifier).isEmpty()
