"""Language identification with unigram models marginalised over all segmentations (Kudo, 2018).

Each language has a probability for every subword piece in a fixed vocabulary. A word's possible
segmentations form a lattice, which the forward algorithm sums over. Pieces never span words, so a
text's likelihood is the product of its word likelihoods, and each task can cache frequent words.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    lit,
    pmod,
    xxhash64,
)

from tickfold.llm.arcs import ArcIndex
from tickfold.llm.arrays import string_buffers, offsets_to_row_indices
from tickfold.llm.batches import with_kernel_columns, map_batches
from tickfold.llm.words import NON_LETTERS, split_words
from tickfold.storage.files import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Additive smoothing pseudocount for every (piece, language) pair.
_SMOOTHING = 0.05
# Batch size for the forward algorithm, measured in words times languages.
_LATTICE_CELLS = 2**15
_CACHE_BYTES = 2**24


class Lattice(NamedTuple):
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are pieces."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    offsets: np.ndarray

    def log_sums(
        self, log_probabilities: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Return the forward (or backward) log probabilities for each node and language."""
        origins = self.offsets[1:] - 1 if backward else self.offsets[:-1]
        tails, heads = (
            (self.targets, self.sources) if backward else (self.sources, self.targets)
        )
        num_nodes = self.offsets[-1]
        distances = np.abs(
            np.arange(num_nodes) - origins[offsets_to_row_indices(self.offsets)]
        )
        order = np.argsort(heads, kind="stable")
        sort_keys = distances.astype(np.min_scalar_type(distances.max()))
        order = order[np.argsort(sort_keys[heads[order]], kind="stable")]
        tails = tails[order]
        heads = heads[order]
        pieces = self.pieces[order]
        edge_offsets = np.flatnonzero(np.diff(heads, prepend=-1, append=-1))
        head_nodes = heads[edge_offsets[:-1]]
        level_offsets = np.flatnonzero(
            np.diff(distances[head_nodes], prepend=0, append=0)
        )

        sums = np.zeros((num_nodes, log_probabilities.shape[1]))
        prev_offset = 1 if backward else -1
        for start, stop in pairwise(level_offsets):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            nodes = head_nodes[start:stop]
            # Normalise by the previous node's score to keep exp() from overflowing or underflowing.
            scores = sums.take(tails[edges], axis=0) - sums.take(
                heads[edges] + prev_offset, axis=0
            )
            scores += log_probabilities.take(pieces[edges], axis=0)
            totals = np.add.reduceat(
                np.exp(scores), edge_offsets[start:stop] - edge_offsets[start]
            )
            sums[nodes] = np.log(totals) + sums.take(nodes + prev_offset, axis=0)
        return sums


@dataclass(frozen=True)
class Vocabulary:
    """A trie of subword pieces with byte fallback. A leading space marks the start of a word."""

    arcs: ArcIndex
    piece_after: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Iterable[str]) -> Self:
        """Build a vocabulary from `pieces` and all single bytes, with ids in UTF-8 byte order."""
        encoded = sorted(
            {piece.encode() for piece in pieces} | {bytes([b]) for b in range(256)}
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(encoded)}
        prefixes = {
            piece[:length] for piece in encoded for length in range(len(piece) + 1)
        }
        # Breadth-first order guarantees that arc n leads to state n + 1.
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(ordered)}
        arcs = [
            (states[path[:-1]], path[-1], piece_ids.get(path, -1))
            for path in ordered[1:]
        ]
        sources, labels, piece_after = np.array(arcs).T.copy()
        return cls(ArcIndex.of(sources, labels, len(states)), piece_after, len(encoded))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the pieces of a SentencePiece model that can occur in lower-case text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        pieces = (piece.replace("▁", " ") for piece in model.id_to_piece(ids))
        return cls.of(piece for piece in pieces if piece == piece.lower())

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice for `words` with a vectorised trie traversal from every byte offset."""
        space, empty = (pa.scalar(text, words.type) for text in (" ", ""))
        content, offsets = string_buffers(
            pc.binary_join_element_wise(space, words, space, empty)
        )
        in_word = np.ones(len(content), bool)
        in_word[offsets[1:] - 1] = False
        positions = np.flatnonzero(in_word)
        states, edges = np.zeros_like(positions), []
        while len(positions):
            matched, arcs = self.arcs.follow(states, content[positions])
            positions = positions[matched] + 1
            pieces = self.piece_after[arcs]
            complete = np.flatnonzero(pieces >= 0)
            edges.append(
                (
                    positions[complete] - len(edges) - 1,
                    positions[complete],
                    pieces[complete],
                )
            )
            active = np.flatnonzero(in_word[positions])
            positions = positions[active]
            states = arcs[active] + 1
        return Lattice(*map(np.concatenate, zip(*edges)), offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model holding the log probability of each piece (row) in each language (column)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log likelihood per language, marginalised over its segmentations."""
        scores = np.empty((len(words), len(self.languages)))
        batch_size = _LATTICE_CELLS // len(self.languages)
        for start in range(0, len(words), batch_size):
            lattice = self.vocabulary.lattice(words[start : start + batch_size])
            log_alpha = lattice.log_sums(self.log_probabilities)
            scores[start : start + batch_size] = log_alpha[lattice.offsets[1:] - 1]
        return scores

    def predict(
        self, texts: pa.Array, cache: Callable[[pa.Array], np.ndarray] | None = None
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its posterior under a uniform prior."""
        labels = pa.array([*self.languages, UNDETERMINED])
        label_ids = np.full(len(texts), len(self.languages))
        posterior = np.zeros(len(texts))
        lowercased = pc.utf8_lower(texts)
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(lowercased, r"\pL").fill_null(False)
        )
        if self.languages and len(valid_rows):
            words, offsets = split_words(lowercased.take(valid_rows), NON_LETTERS)
            encoded = words.dictionary_encode()
            word_ids = encoded.indices.to_numpy().astype(np.intp)
            word_scores = (cache or self.log_likelihoods)(encoded.dictionary).T.copy()
            scores = np.array(
                [np.add.reduceat(row[word_ids], offsets[:-1]) for row in word_scores]
            )
            label_ids[valid_rows] = scores.argmax(axis=0)
            posterior[valid_rows] = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return labels.take(label_ids), posterior


class WordLikelihoodCache:
    """Cache a model's `log_likelihoods` results until they reach `max_bytes`.

    Entries are never evicted, since frequent words tend to appear early. Once the cache is full,
    uncached words are rescored on every call.
    """

    def __init__(self, model: LanguageModel, max_bytes: int = _CACHE_BYTES):
        self.model, self.max_bytes = model, max_bytes
        self.words = pa.array([], pa.large_string())
        self.scores = np.empty((0, len(model.languages)))

    def __call__(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return the log likelihoods of `words`, which must be distinct."""
        positions = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        scores = np.empty((len(words), self.scores.shape[1]))
        is_new = np.ones(len(words), bool)
        scores[positions[hits]], is_new[positions[hits]] = (
            self.scores.take(hits, axis=0),
            False,
        )
        new_words = words.filter(is_new)
        scores[is_new] = new_scores = self.model.log_likelihoods(new_words)
        if self.words.nbytes + self.scores.nbytes < self.max_bytes:
            self.words = pa.concat_arrays([self.words, new_words])
            self.scores = np.concatenate([self.scores, new_scores])
        return scores


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 3000,
    iterations: int = 3,
) -> LanguageModel:
    """Estimate the piece probabilities from `text` and `lang` by expectation-maximisation.

    Texts are deduplicated per language and downsampled by hash to about `documents_per_language`.
    Training is distributed, so this limit can be arbitrarily high. Rows with a null language or
    text are ignored. If no rows remain, the returned model has no languages.
    """
    valid_df = labelled_df.select(col("lang").cast("string"), "text").dropna()
    distinct_count = approx_count_distinct("text")
    doc_counts = dict(
        valid_df.groupBy("lang").agg(distinct_count).take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = tuple(sorted(doc_counts))
    uniform_log_probs = np.full(
        (vocabulary.size, len(languages)), -np.log(vocabulary.size)
    )
    model = LanguageModel(vocabulary, languages, uniform_log_probs)
    if not languages:
        return model

    language_id = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    doc_count = lit([doc_counts[language] for language in languages])[language_id]
    sampled_df = valid_df.filter(
        pmod(xxhash64("text"), doc_count) < documents_per_language
    )
    training_df = sampled_df.select(language_id.alias("language"), "text").distinct()
    partial_df = map_batches(
        training_df, _count_words, "language int, count long, word string"
    )
    totals_df = partial_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    word_counts_df = materialize(
        totals_df.select("language", "count", "word"), "language-words"
    )
    for _ in range(iterations):
        model = _run_em_step(model, word_counts_df)
    return model


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of `text`, and its probability `lang_score`.

    Returns `und` with a score of 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently and without
    truncation, so duplicates are preserved and empty input gives empty output. Existing columns
    with the same names are overwritten.
    """
    cache = WordLikelihoodCache(model)
    schema = "lang_pred string, lang_score double"
    return with_kernel_columns(
        docs_df, "text", lambda texts: model.predict(texts, cache), schema
    )


def _count_words(languages: pa.Array, texts: pa.Array) -> list[pa.Array]:
    words, offsets = split_words(pc.utf8_lower(texts), NON_LETTERS)
    table = pa.table(
        {"language": languages.take(offsets_to_row_indices(offsets)), "word": words}
    )
    counts = table.group_by(["language", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [counts[name].combine_chunks() for name in ("language", "count_all", "word")]


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    """Run one EM iteration: compute expected piece counts by forward-backward, then normalise."""
    vocabulary = model.vocabulary

    def run_e_step(
        languages: pa.Array, counts: pa.Array, words: pa.Array
    ) -> list[np.ndarray]:
        expected_counts = np.zeros_like(model.log_probabilities)
        for language in np.unique(languages):
            language_rows = np.flatnonzero(languages.to_numpy() == language)
            weights = model.log_probabilities[:, [language]]
            for rows in np.array_split(
                language_rows, len(language_rows) // _LATTICE_CELLS + 1
            ):
                lattice = vocabulary.lattice(words.take(rows))
                alpha = lattice.log_sums(weights)
                beta = lattice.log_sums(weights, backward=True)
                word_ids = offsets_to_row_indices(lattice.offsets)[lattice.sources]
                log_joint = (
                    alpha[lattice.sources]
                    + weights[lattice.pieces]
                    + beta[lattice.targets]
                )
                posteriors = np.exp(log_joint - beta[lattice.offsets[word_ids]]).ravel()
                np.add.at(
                    expected_counts[:, language],
                    lattice.pieces,
                    posteriors * counts.to_numpy()[rows][word_ids],
                )
        return [*np.nonzero(expected_counts), expected_counts[expected_counts != 0]]

    partial_df = map_batches(
        word_counts_df, run_e_step, "piece long, language long, uses double"
    )
    totals = partial_df.groupBy("piece", "language").agg(F.sum("uses")).toArrow()
    pieces, languages, expected_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.full_like(model.log_probabilities, _SMOOTHING)
    counts[pieces, languages] += expected_counts
    return LanguageModel(
        vocabulary, model.languages, np.log(counts / counts.sum(axis=0))
    )
