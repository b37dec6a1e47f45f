"""Queries that apply the corpus operators to full tables, each taking `(spark, data_dir)`.

The tables are `<data_dir>/<name>.parquet`: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tickfold.llm import (
    bpe,
    decontamination,
    language,
    neighbours,
    pii,
    quality,
    sharding,
)
from tickfold.llm.jaccard_join import jaccard_join
from tickfold.llm.pii_patterns import BASE_KINDS
from tickfold.llm.vocabularies import vocabulary_path
from tickfold.llm.word_bpe import WordBpe
from tickfold.storage.files import new_scratch_path

NUM_SHARDS = 16
QUALITY_THRESHOLD = 0.7

# DuckDB reference query for `near_duplicate_classes`.
NEAR_DUPLICATE_CLASSES_SQL = (
    Path(__file__).with_name("near_duplicate_classes.sql").read_text()
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = col("quality_score")
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle into 16 balanced shards.

    The full documents are written as shards to a scratch directory. Sizes and checksums are
    computed from the texts read back from those files.
    """
    sharded_docs = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    output_dir = new_scratch_path(spark, "shards")
    sharding.write_shards(sharded_docs, output_dir)
    written_docs = spark.read.schema(sharded_docs.schema).parquet(output_dir)
    text_bytes = col("text").cast("binary")
    return written_docs.select(
        "doc_id",
        (coalesce(length(text_bytes), lit(0)).cast("long") + 1).alias("size"),
        coalesce(crc32(text_bytes), lit(0)).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("n_rows")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    return language.identify_language(
        docs.select("doc_id", "text"), train_language_model(docs)
    ).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("token_ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base-pattern spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii.find_personal_data(docs, pii.fit_span_classifier(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing each item and its edit distance."""
    docs = read_table(spark, data_dir, "documents")
    contamination = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    matches = sort_array(collect_list(struct("item_id", "edits"))).alias("matches")
    matches_by_doc = contamination.groupBy("doc_id").agg(matches)
    docs_with_matches = docs.select("doc_id").join(matches_by_doc, "doc_id", "left")
    return docs_with_matches.select(
        "doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit a language model on the public 32k SentencePiece vocab, holding out 20% of `docs`."""
    vocabulary = language.Vocabulary.from_sentencepiece(
        vocabulary_path("piece_bpe_32k.model")
    )
    return language.fit_language_model(docs.filter(~in_fold(0, 5)), vocabulary)


def tokenize(docs: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, token count and digests, using the public word BPE."""
    texts = docs.select("doc_id", "text")
    encoder = bpe.compile_encoder(
        texts, WordBpe.from_file(vocabulary_path("word_bpe_49k.json"))
    )
    token_ids = col("token_ids")
    return bpe.encode_and_decode(texts, encoder).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        token_ids,
    )
