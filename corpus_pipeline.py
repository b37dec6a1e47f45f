"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory.
It processes the full text of every row output by the previous stage. All stages but the last return
the columns of `docs` and pass extra columns through unchanged, whatever their names. Duplicate rows
are treated identically until the second stage deduplicates them. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from tickfold.llm import decontamination, jaccard_join, language, pii, queries
from tickfold.storage.files import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose top language probability is below `MIN_LANGUAGE_SCORE`.

    Null, empty and letterless texts are dropped. The model is trained on `lang`, and a null `lang`
    is filled with the prediction. If there are no labels, all texts containing a letter are kept.
    """
    model = queries.train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = language.identify_language(_pack_passthrough_columns(docs), model)
    confident_df = scored_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE)
    return _unpack_passthrough_columns(
        confident_df, docs, lang=coalesce("others.lang", "lang_pred")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest id in each cluster.

    Null and empty texts belong to no cluster and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and update `n_chars` for the masked rows.

    No rows are dropped. Null texts, empty texts and texts without PII are unchanged.
    """
    masked_df = pii.mask_personal_data(
        _pack_passthrough_columns(docs), pii.fit_span_classifier(docs)
    )
    n_chars = when(size("pii_spans") > 0, length("text")).otherwise(
        col("others.n_chars")
    )
    return _unpack_passthrough_columns(masked_df, docs, n_chars=n_chars)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and digests of the ids and decoded text. Null text has no ids."""
    return queries.tokenize(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into the `others` struct so operators can't overwrite them."""
    return docs.select(struct("*").dropFields("text").alias("others"), "text")


def _unpack_passthrough_columns(
    packed_df: DataFrame, original_df: DataFrame, **overrides
) -> DataFrame:
    """Undo `_pack_passthrough_columns`: restore the columns of `original_df` with `overrides`."""
    column_exprs = {"text": col("text"), **overrides}
    return packed_df.select(
        *(
            column_exprs.get(name, packed_df.others[name]).alias(name)
            for name in original_df.columns
        )
    )
