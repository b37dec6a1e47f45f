"""A fastText-style quality classifier on averaged subword embeddings (Joulin et al., 2017).

The word and character n-grams of a text are hashed to rows of a learned embedding table. Those
rows are mean-pooled into a text vector, which a two-class softmax converts to a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from tickfold.llm.arrays import (
    string_buffers,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tickfold.llm.batches import with_kernel_columns
from tickfold.llm.words import ASCII_WHITESPACE, hash_words, split_words
from tickfold.storage.files import materialize

CHARACTER_NGRAMS = (2, 3, 4)
WORD_NGRAMS = (1, 2, 3)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramBag(NamedTuple):
    """The embedding table row indices of one n-gram type, for a batch of texts."""

    rows: np.ndarray
    offsets: np.ndarray

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of `values` over each text's rows, or 0 for a text with no rows."""
        counts = np.diff(self.offsets)
        sums = np.zeros(len(counts))
        starts = self.offsets[:-1][counts > 0]
        sums[counts > 0] = np.add.reduceat(values.take(self.rows), starts)
        return sums / np.maximum(counts, 1)

    def spread(self, errors: np.ndarray, num_buckets: int) -> np.ndarray:
        """Backpropagate through `means` by distributing each text's error evenly over its rows."""
        counts = np.diff(self.offsets)
        return np.bincount(
            self.rows, np.repeat(errors / np.maximum(counts, 1), counts), num_buckets
        )


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and the softmax weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def bags(self, texts: pa.Array) -> Iterator[NgramBag]:
        """Hash the n-grams of `texts`, yielding one bag per n-gram type and length.

        Repeats of a word n-gram within a text map to a shared bucket. Mean pooling could not
        otherwise detect repetition of words that were not seen in training.
        """
        shift = np.uint32(33 - len(self.embeddings).bit_length())
        utf32_bytes = string_buffers(texts)[0].tobytes().decode().encode("utf-32-le")
        offsets = counts_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
        for _, hashes in _hash_ngrams(
            np.frombuffer(utf32_bytes, np.uint32), offsets, CHARACTER_NGRAMS
        ):
            yield NgramBag(hashes >> shift, offsets)

        words, offsets = split_words(texts, ASCII_WHITESPACE)
        text_index_bits = offsets_to_row_indices(offsets) << 32
        for length, hashes in _hash_ngrams(
            hash_words(words).astype(np.uint32), offsets, WORD_NGRAMS
        ):
            sorted_keys = np.sort(text_index_bits | hashes)
            buckets = sorted_keys.astype(np.uint32) >> shift
            buckets[(np.diff(sorted_keys, prepend=-1) == 0) & (buckets > 0)] = length
            yield NgramBag(buckets, offsets)

    def probabilities(self, bags: Iterator[NgramBag] | list[NgramBag]) -> np.ndarray:
        """Return the softmax probability of label 1, weighting all n-gram types equally.

        A two-class softmax depends only on the logit difference, which is linear in the
        embeddings. They are therefore projected first, so only one scalar per n-gram is averaged.
        """
        projected = self.embeddings @ (self.weights[1] - self.weights[0])
        margins = np.mean([bag.means(projected) for bag in bags], axis=0)
        return np.exp(-np.logaddexp(0, self.biases[0] - self.biases[1] - margins))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_bytes: int = 2**27,
    steps: int = 300,
    batch_size: int = 32,
    learning_rate: float = 0.3,
    bucket_bits: int = 17,
    embedding_dim: int = 8,
    seed: int = 1,
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from `docs.text`, joined on `doc_id`.

    Runs `steps` steps of mini-batch SGD with AdaGrad on untruncated labelled documents, sampled by
    a hash of their id. The sample is capped at `max_examples` documents and `max_bytes` of text in
    total. Null labels and labels other than 0 or 1 are ignored. Duplicate ids use the mean label
    and the lexicographically smallest text. With no examples, the model scores every text 0.5.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_targets = labels_by_doc.agg(avg("quality").alias("target"))
    matched_targets = doc_targets.join(docs.select("doc_id"), "doc_id", "semi")
    sort_keys = [xxhash64("doc_id", lit(seed)), col("doc_id")]
    sampled_targets = matched_targets.orderBy(sort_keys).limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_targets), "doc_id"
    )
    sample = labelled_docs.groupBy("doc_id", "target").agg(F.min("text").alias("text"))
    capped_sample = _limit_by_bytes(
        materialize(sample, "quality-examples"), sort_keys, max_bytes
    )
    examples = capped_sample.toArrow().sort_by("doc_id")
    texts = examples["text"].combine_chunks()
    targets = examples["target"].to_numpy()

    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.zeros((2**bucket_bits, embedding_dim), np.float32),
        rng.normal(size=(2, embedding_dim)).astype(np.float32),
        np.zeros(2, np.float32),
    )
    if len(targets):
        num_samples = steps * batch_size
        epochs = [
            rng.permutation(len(targets))
            for _ in range(num_samples // len(targets) + 1)
        ]
        batches = np.concatenate(epochs)[:num_samples].reshape(steps, batch_size)
        _run_gradient_descent(
            model,
            ((texts.take(indices), targets[indices]) for indices in batches),
            learning_rate,
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `quality_score`, the predicted probability that `text` has label 1.

    A null or empty text maps to the zero vector, so its score depends only on the biases. Rows are
    scored independently and without truncation, so duplicates are preserved and empty input gives
    empty output. An existing `quality_score` column is replaced.
    """
    return with_kernel_columns(
        docs,
        "text",
        lambda texts: [model.probabilities(model.bags(texts))],
        "quality_score double",
    )


def _limit_by_bytes(
    sample: DataFrame, sort_keys: list[Column], max_bytes: int
) -> DataFrame:
    """Return the first rows by `sort_keys` whose texts total at most `max_bytes`.

    `sample` must have a bounded row count, because the window is unpartitioned.
    """
    sizes = sample.select(
        "doc_id", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy(sort_keys)).alias("so_far")
    totals = sizes.filter(col("size") <= max_bytes).select("doc_id", cumulative_bytes)
    return sample.join(
        broadcast(totals.filter(col("so_far") <= max_bytes)), "doc_id", "semi"
    )


def _hash_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the n-gram hash at every position, or 0 if it overruns its text."""
    hashes = np.zeros_like(symbols)
    for length in range(1, max(lengths) + 1):
        next_symbols = symbols[length - 1 :]
        hashes = hashes ^ (hashes >> np.uint32(15))
        hashes[: len(next_symbols)] += next_symbols
        hashes *= _HASH_MULTIPLIER
        num_incomplete = np.minimum(np.diff(offsets), length - 1)
        hashes[concat_ranges(offsets[1:] - num_incomplete, num_incomplete)] = 0
        if length in lengths:
            yield length, hashes


def _run_gradient_descent(
    model: QualityModel,
    batches: Iterator[tuple[pa.Array, np.ndarray]],
    learning_rate: float,
) -> None:
    """Minimise cross-entropy in place, with one AdaGrad step per batch of texts and labels."""
    parameters = (model.embeddings, model.weights, model.biases)
    # A nonzero initial accumulator keeps updates to rare n-grams small, which limits overfitting.
    accumulators = [np.full_like(parameter, 1e-5) for parameter in parameters]
    signs = np.float32([-1, 1])
    for texts, targets in batches:
        bags = list(model.bags(texts))
        errors = (model.probabilities(bags) - targets) / len(targets)
        bucket_errors = sum(
            bag.spread(errors / len(bags), len(model.embeddings)) for bag in bags
        )
        bucket_errors_f32 = bucket_errors.astype(np.float32)
        gradients = (
            bucket_errors_f32[:, None] @ (signs @ model.weights)[None],
            np.outer(signs, bucket_errors_f32 @ model.embeddings),
            signs * errors.sum(),
        )
        for parameter, accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            parameter -= learning_rate * gradient / np.sqrt(accumulator)
