"""Scan for leaked credentials, using a random forest to filter out false positives.

A high-recall regex finds candidates. A forest trained on labelled findings scores each one on its
length, character transitions, dictionary coverage, file path and context words. The trained trees
are compiled to array literals, so the entire scan runs as native column expressions.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    from_json,
    get,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    try_element_at,
    xxhash64,
)

from tickfold.operators.frames import with_columns_evaluated_once
from tickfold.storage.files import materialize, new_scratch_path

# Words common in identifiers and placeholders but missing from a natural-language dictionary.
CODE_WORDS = tuple(
    """access api changeme client config default dummy env example file get here http key main
    password path placeholder replace sample secret service src test token user value""".split()
)

_ASSIGNMENT_PATTERN = r"""[=:] ?["']?"""
# Matches an assigned value of 8+ characters, or any run of 16+ token characters.
_CANDIDATE_PATTERN = (
    rf"""{_ASSIGNMENT_PATTERN}[!#-&*+\-.-9?A-Z^_a-~]{{8,}}+|[\w+/-]{{16,}}+"""
)
_CONTEXT_WORDS, _CONTEXT_CHARACTERS = 3, 48
# Minimum absolute z-score for a context word or path token's weight to count as significant.
_MIN_DEVIATIONS = 3.5
_MAX_TERMS = 256


def load_common_words(path: str, count: int = 1000) -> tuple[str, ...]:
    """Return `CODE_WORDS` plus the first `count` whole words of a byte-level BPE vocabulary."""
    token_to_id = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
    tokens = sorted(token_to_id, key=token_to_id.get)
    words = [token[1:] for token in tokens if re.fullmatch("Ġ[a-z]{3,}", token)]
    return (*CODE_WORDS, *words[:count])


@dataclass(frozen=True)
class DecisionForest:
    """The nodes of all trees in parallel arrays. Both children of a leaf are the leaf itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    probabilities: np.ndarray
    depth: int

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel) -> Self:
        """Build a forest from a Spark ML model by saving it and reading back its node table."""
        model_dir = new_scratch_path(spark, "secret-forest")
        model.save(model_dir)
        nodes = (
            spark.read.parquet(f"{model_dir}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
        node_indices = {
            (node.treeID, node.id): index for index, node in enumerate(nodes)
        }
        children = [
            node_indices.get((node.treeID, child_id), index)
            for index, node in enumerate(nodes)
            for child_id in (node.leftChild, node.rightChild)
        ]
        return cls(
            np.int32(
                [node_indices[tree_id, 0] for tree_id in range(model.getNumTrees)]
            ),
            np.int32([max(node.split.featureIndex, 0) for node in nodes]),
            np.array(
                [sum(node.split.leftCategoriesOrThreshold, 0.0) for node in nodes]
            ),
            np.int32(children),
            np.array(
                [
                    sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)
                    for node in nodes
                ]
            ),
            model.getMaxDepth(),
        )

    def probability(self, feature_values: Column) -> Column:
        """Return the leaf probability for an array of feature values, averaged over all trees."""

        def descend(node: Column, _: Column) -> Column:
            goes_right = (
                feature_values[lit(self.features)[node]] > lit(self.thresholds)[node]
            )
            return lit(self.children)[2 * node + goes_right.cast("int")]

        def add_tree_probability(acc: Column, root: Column) -> Column:
            leaf = aggregate(array_repeat(lit(0), self.depth), root, descend)
            return acc + lit(self.probabilities)[leaf]

        return aggregate(lit(self.roots), lit(0.0), add_tree_probability) / len(
            self.roots
        )


@dataclass(frozen=True)
class FeatureExtractor:
    """Computes candidate features from a dictionary and learned context word and path weights."""

    dictionary: Sequence[str]
    word_weights: Mapping[str, float]
    path_weights: Mapping[str, float]

    def values(self) -> Column:
        """Return the feature array for a row of `find_candidates`."""
        secret = col("secret")
        length = F.length(secret)
        longest_first = sorted(self.dictionary, key=len, reverse=True)
        non_dictionary_chars = regexp_replace(
            lower(secret), "|".join(map(re.escape, longest_first)), ""
        )

        def match_ratio(pattern: str) -> Column:
            return regexp_count(secret, lit(pattern)) / length

        return array(
            length.cast("double"),
            match_ratio("[a-z][^a-z]|[A-Z][^A-Z]|[0-9][^0-9]"),
            match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
            match_ratio("[A-Z](?=[A-Z])"),
            match_ratio(r"(.)(?=\1)"),
            match_ratio("[^A-Za-z0-9]"),
            1 - F.length(non_dictionary_chars) / length,
            *_extreme_weights(_path_tokens(), self.path_weights),
            *_extreme_weights(_neighbouring_words(), self.word_weights),
        )


@dataclass(frozen=True)
class SecretModel:
    """A feature extractor and its trained forest. Without a forest, every candidate is reported."""

    features: FeatureExtractor
    forest: DecisionForest | None


def find_candidates(files: DataFrame) -> DataFrame:
    """Extract candidate credentials from `text`, with their `before` and `after` context.

    Reads `doc_id`, `path` and `text`, and emits each `secret` with its `start` and `end` offsets in
    code points. A null or empty text has no candidates. Duplicate rows are counted once, and other
    columns are ignored.
    """
    pattern = lit(_CANDIDATE_PATTERN)
    texts = files.select("doc_id", "path", "text")
    with_hits = with_columns_evaluated_once(
        texts, {"hits": regexp_extract_all("text", pattern, 0)}
    )
    with_gaps = with_columns_evaluated_once(
        with_hits.filter(size("hits") > 0),
        {"gaps": split("text", pattern), "version": xxhash64("text")},
    )
    hits, gaps = col("hits"), col("gaps")

    def build_candidate(hit: Column, index: Column) -> Column:
        prefix = regexp_extract(hit, f"^{_ASSIGNMENT_PATTERN}", 0)
        before = concat_ws("", get(hits, index - 1), gaps[index], prefix)
        return struct(
            index.alias("number"),
            (F.length(gaps[index]) + F.length(hit)).alias("advance"),
            substr(hit, F.length(prefix) + 1).alias("secret"),
            right(before, lit(_CONTEXT_CHARACTERS)).alias("before"),
            left(gaps[index + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    file_keys = ["doc_id", "path", "version"]
    candidates = with_gaps.select(
        *file_keys, inline(transform(hits, build_candidate))
    ).distinct()
    running_window = (
        Window.partitionBy(file_keys)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = candidates.withColumn("end", F.sum("advance").over(running_window))
    start = (col("end") - F.length("secret")).alias("start")
    return with_offsets.select(
        "doc_id", "path", start, "end", "secret", "before", "after"
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = CODE_WORDS,
    max_examples: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 8,
    seed: int = 1,
) -> SecretModel:
    """Train a model on `find_candidates` rows labelled with a boolean `is_secret` column.

    Uses at most `max_examples` distinct findings, sampled by hash. Rows with a null label or a null
    or empty secret are ignored. Unless both classes are present, no forest is trained and the model
    filters nothing out.
    """
    columns = ["path", "secret", "before", "after", "is_secret"]
    valid_findings = findings.select(columns).filter(
        col("is_secret").isNotNull() & (col("secret") != "")
    )
    sampled_findings = (
        valid_findings.distinct()
        .orderBy(xxhash64(*columns, lit(seed)))
        .limit(max_examples)
    )
    sample = materialize(
        sampled_findings.withColumn("label", col("is_secret").cast("double")),
        "findings",
    )
    num_examples, num_secrets = sample.agg(F.count("*"), count_if("is_secret")).first()
    if num_secrets in (0, num_examples):
        return SecretModel(FeatureExtractor(dictionary, {}, {}), None)

    term_cols = (_neighbouring_words(), _path_tokens())
    extractor = FeatureExtractor(
        dictionary,
        *(
            _fit_term_weights(sample, terms, num_secrets / num_examples)
            for terms in term_cols
        ),
    )
    train_df = sample.select("label", extractor.values().alias("values"))
    vectors = materialize(train_df, "features").withColumn(
        "features", array_to_vector("values")
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    return SecretModel(
        extractor, DecisionForest.of(findings.sparkSession, classifier.fit(vectors))
    )


def scan_secrets(
    files: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Return the candidates whose `probability` of being a secret is at least `threshold`.

    Texts and candidates are never truncated. A null path has no tokens, a null id is passed
    through, and empty input produces no findings.
    """
    candidates = find_candidates(files)
    if model.forest is None:
        return candidates.withColumn("probability", lit(1.0))
    with_features = with_columns_evaluated_once(
        candidates, {"values": model.features.values()}
    )
    scored = with_columns_evaluated_once(
        with_features, {"probability": model.forest.probability(col("values"))}
    )
    return scored.filter(col("probability") >= threshold).drop("values")


def _tokenize(text: Column | str) -> Column:
    """Split `text` into lowercase runs of letters, also splitting at camelCase boundaries."""
    spaced_text = regexp_replace(coalesce(text, lit("")), "(?<=[a-z])(?=[A-Z])", " ")
    return regexp_extract_all(lower(spaced_text), lit(r"\p{L}+"), 0)


def _path_tokens() -> Column:
    return _tokenize("path")


def _neighbouring_words() -> Column:
    nearest_first = (reverse(_tokenize("before")), _tokenize("after"))
    return concat(*(F.slice(words, 1, _CONTEXT_WORDS) for words in nearest_first))


def _fit_term_weights(
    sample: DataFrame, terms: Column, base_rate: float
) -> dict[str, float]:
    """Return weights for the most significant terms: each one's secret rate minus `base_rate`."""
    occurrences = sample.select(explode(array_distinct(terms)).alias("term"), "label")
    weight = avg("label") - base_rate
    z_score = F.abs(weight) * sqrt(F.count("*") / (base_rate * (1 - base_rate)))
    term_stats = occurrences.groupBy("term").agg(
        weight.alias("weight"), z_score.alias("deviations")
    )
    significant_terms = term_stats.filter(col("deviations") >= _MIN_DEVIATIONS)
    return dict(
        significant_terms.orderBy(desc("deviations"), "term")
        .drop("deviations")
        .take(_MAX_TERMS)
    )


def _extreme_weights(
    terms: Column, weights: Mapping[str, float]
) -> tuple[Column, Column]:
    """Return the most positive and most negative weights among `terms`, each defaulting to 0."""
    weight_map = from_json(lit(json.dumps(weights)), "map<string, double>")
    term_weights = array_append(
        transform(terms, lambda term: try_element_at(weight_map, term)), 0.0
    )
    return array_max(term_weights), array_min(term_weights)
