"""PII detection and masking with a weakly supervised span classifier.

Matches of the strict base patterns are always accepted. High-recall patterns generate additional
candidates, which regex, gazetteer and context labelers vote on. Spark counts the vote patterns
across the corpus, and expectation-maximisation estimates each labeler's accuracy from the counts.
The resulting soft labels train a logistic classifier on span shape and context word features.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tickfold.llm.batches import with_kernel_columns, map_batches
from tickfold.llm.pii_labelers import (
    LABELERS,
    Candidate,
    estimate_accuracies,
    sigmoid,
    vote_weights,
)
from tickfold.llm.pii_patterns import (
    BASE_KINDS,
    CANDIDATE_KINDS,
    KINDS,
    CandidateKind,
    Span,
    find_base_spans,
)
from tickfold.storage.files import materialize

SPANS_SCHEMA = "pii_spans array<struct<kind: string, start: long, end: long>>"

_FEATURE_BUCKETS = 2**16
_NUM_FEATURES = 5
_CONTEXT_WORDS, _CONTEXT_CHARACTERS = 3, 48


@dataclass(frozen=True)
class SpanClassifier:
    """A PII classifier combining per-kind labeler accuracies with logistic regression weights."""

    accuracies: np.ndarray
    feature_weights: np.ndarray
    threshold: float

    def log_odds(
        self, kinds: np.ndarray, votes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return each candidate's log odds: its weighted votes plus its feature weights."""
        vote_scores = (vote_weights(self.accuracies)[kinds] * votes).sum(axis=1)
        return vote_scores + self.feature_weights[features].sum(axis=1)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's base spans and any accepted candidates not nested in another span."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in _find_matching_indices(texts, r"@|[0-9][ ().-]*[0-9]"):
            spans_by_row[row] += find_base_spans(texts[row].as_py())
        if candidates := list(_candidates(texts)):
            rows, spans, *model_inputs = zip(*candidates)
            is_accepted = (
                sigmoid(self.log_odds(*map(np.array, model_inputs))) >= self.threshold
            )
            for i in np.flatnonzero(is_accepted):
                spans_by_row[rows[i]].append(spans[i])
        return [
            row_spans and _drop_nested_spans(row_spans) for row_spans in spans_by_row
        ]


def fit_span_classifier(
    docs_df: DataFrame,
    threshold: float = 0.8,
    max_examples: int = 100_000,
    steps: int = 100,
) -> SpanClassifier:
    """Fit a PII span classifier on the unlabelled `text` column of `docs_df`.

    Labeler accuracies are estimated from all candidates in all documents. The classifier is trained
    on at most `max_examples` distinct candidates, sampled by hash, and accepts spans with a
    probability of at least `threshold`. With no candidates, it falls back to the prior accuracies.
    """

    def extract_candidates(texts: pa.Array) -> list:
        candidates = list(_candidates(texts))
        return [[candidate[column] for candidate in candidates] for column in (2, 3, 4)]

    schema = "kind int, votes array<tinyint>, features array<int>"
    grouped = map_batches(docs_df.select("text"), extract_candidates, schema).groupBy(
        "kind", "votes", "features"
    )
    candidates_df = materialize(grouped.count(), "pii-candidates")

    # Safe to collect to the driver: each kind has at most 3 ** len(LABELERS) vote patterns.
    patterns = (
        candidates_df.groupBy("kind", "votes")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    kinds = patterns["kind"].to_numpy()
    counts = patterns["count"].to_numpy()
    votes = _to_matrix(patterns["votes"], len(LABELERS))
    priors = np.array([labeler.prior_accuracy for labeler in LABELERS])
    accuracies = [
        estimate_accuracies(votes[kinds == kind], counts[kinds == kind], priors)
        for kind in range(len(CANDIDATE_KINDS))
    ]
    label_model = SpanClassifier(
        np.array(accuracies), np.zeros(_FEATURE_BUCKETS), threshold
    )

    sample = (
        candidates_df.orderBy(xxhash64("votes", "features"))
        .limit(max_examples)
        .toArrow()
    )
    votes = _to_matrix(sample["votes"], len(LABELERS))
    features = _to_matrix(sample["features"], _NUM_FEATURES)
    posteriors = sigmoid(
        label_model.log_odds(sample["kind"].to_numpy(), votes, features)
    )
    # Treat candidates with no positive votes as negative examples.
    soft_labels = np.where((votes > 0).any(axis=1), posteriors, 0)
    return SpanClassifier(
        label_model.accuracies,
        _fit_logistic_regression(features, soft_labels, steps),
        threshold,
    )


def find_personal_data(docs_df: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add `pii_spans`, holding the `kind`, `start` and `end` of each PII span in `text`.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then by `KINDS`
    order, and may overlap. Null or empty texts have no spans. Rows are processed independently and
    without truncation, so duplicates are preserved and empty input gives empty output. An existing
    `pii_spans` column is overwritten.
    """
    return with_kernel_columns(
        docs_df, "text", lambda texts: [classifier.spans(texts)], SPANS_SCHEMA
    )


def mask_personal_data(docs_df: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, and add `pii_spans`.

    Span offsets refer to the original text. Overlapping spans are merged into one placeholder that
    uses the first span's kind. Null texts and texts without spans are left unchanged.
    """

    def mask_batch(texts: pa.Array) -> list:
        spans = classifier.spans(texts)
        has_pii = np.array([bool(row_spans) for row_spans in spans])
        masked = [
            _mask_spans(texts[row].as_py(), spans[row])
            for row in np.flatnonzero(has_pii)
        ]
        return [
            pc.replace_with_mask(texts, has_pii, pa.array(masked, texts.type)),
            spans,
        ]

    return with_kernel_columns(
        docs_df, "text", mask_batch, f"text string, {SPANS_SCHEMA}"
    )


def _find_matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    ).tolist()


def _candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, Span, int, list[int], list[int]]]:
    """Yield each candidate's row index, span, kind id, labeler votes and hashed features."""
    rows = _find_matching_indices(
        texts, "|".join(kind.hint for kind in CANDIDATE_KINDS)
    )
    filtered_texts = texts.take(pa.array(rows, pa.int64()))
    for kind_id, kind in enumerate(CANDIDATE_KINDS):
        pattern = re.compile(kind.pattern)
        # Cache results, since repetitive text often yields the same span in the same context.
        featurize = cache(partial(_compute_votes_and_features, kind))
        for i in _find_matching_indices(filtered_texts, kind.hint):
            text = filtered_texts[i].as_py()
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
                model_inputs = featurize(
                    before, text[start:end], text[end : end + _CONTEXT_CHARACTERS]
                )
                yield rows[i], Span(kind.name, start, end), kind_id, *model_inputs


def _compute_votes_and_features(
    kind: CandidateKind, before: str, text: str, after: str
) -> tuple[list, list]:
    context = _tokenize(before)[-_CONTEXT_WORDS:], _tokenize(after)[:_CONTEXT_WORDS]
    candidate = Candidate(
        kind, text, _tokenize(text), *context, before[-1:] + after[:1]
    )
    return [labeler.vote(candidate) for labeler in LABELERS], _extract_features(
        candidate
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def _extract_features(span: Candidate) -> list[int]:
    """Hash a span's shape, first and last words, and adjacent words into feature buckets."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", span.text))
    values = (shape, span.words[0], span.words[-1], span.before[-1:], span.after[:1])
    feature_names = (f"{span.kind.name} {i} {value}" for i, value in enumerate(values))
    return [zlib.crc32(name.encode()) % _FEATURE_BUCKETS for name in feature_names]


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _fit_logistic_regression(
    features: np.ndarray, soft_labels: np.ndarray, steps: int
) -> np.ndarray:
    """Fit L2-regularised logistic regression, scaling gradient steps by a curvature bound."""
    l2_penalty = 10
    counts = np.bincount(features.ravel(), minlength=_FEATURE_BUCKETS)
    weights = np.zeros(_FEATURE_BUCKETS)
    curvature = counts * _NUM_FEATURES / 4 + l2_penalty
    for _ in range(steps):
        errors = np.repeat(
            sigmoid(weights[features].sum(axis=1)) - soft_labels, _NUM_FEATURES
        )
        gradient = (
            np.bincount(features.ravel(), errors, _FEATURE_BUCKETS)
            + l2_penalty * weights
        )
        weights -= gradient / curvature
    return weights


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    filtered_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > max_end or span.kind in BASE_KINDS:
            filtered_spans.append(span)
        max_end = max(max_end, span.end)
    return sorted(filtered_spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
