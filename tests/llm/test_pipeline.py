"""Tests for the five-stage pipeline from documents to token IDs. Texts and the email are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import SYLLABLES, generate_text, with_extra_columns
from tickfold.llm.vocabularies import vocabulary_path
from tickfold.storage.files import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(30, "item")
PII_TEXT = generate_text(40, "private") + " someone@mail.example"


def make_document_row(doc_id, text, lang="en"):
    return doc_id, text, lang, None, text and len(text) or 0


CLEAN_ROWS = [
    make_document_row(i, generate_text(200, i, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 4)
]
CLEAN_ROWS.append(make_document_row(20, generate_text(100_000, "long")))
UNLABELLED_ROW = make_document_row(21, generate_text(80, 21, "de"), None)
NO_LANGUAGE_ROWS = [
    make_document_row(30, None),
    make_document_row(31, ""),
    make_document_row(32, "12 34"),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    make_document_row(40, CLEAN_ROWS[0][1]),
    make_document_row(41, CLEAN_ROWS[0][1] + " thing"),
]
CONTAMINATED_ROW = make_document_row(50, f"{generate_text(90, 50)} {BENCHMARK_TEXT}")
ROWS = [
    *CLEAN_ROWS,
    UNLABELLED_ROW,
    *NO_LANGUAGE_ROWS,
    *DUPLICATE_ROWS,
    CONTAMINATED_ROW,
    make_document_row(60, PII_TEXT),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    extra_columns = [
        "lang_pred",
        "lang_score",
        "pii_spans",
        "others",
        "class_id",
        "token_ids",
    ]
    docs_df = with_extra_columns(make_df(spark, DOCUMENT_SCHEMA, ROWS), extra_columns)
    retained_rows = [*CLEAN_ROWS, make_document_row(*UNLABELLED_ROW[:2], "de")]
    expected_by_stage = [
        [
            *retained_rows,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            make_document_row(60, PII_TEXT),
        ],
        [*retained_rows, CONTAMINATED_ROW, make_document_row(60, PII_TEXT)],
        [*retained_rows, make_document_row(60, PII_TEXT)],
        [
            *retained_rows,
            make_document_row(60, PII_TEXT.replace("someone@mail.example", "[EMAIL]")),
        ],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        output_df = materialize(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes
        assert_rows_equal(
            docs_df := output_df, [(*row, *extra_columns) for row in expected]
        )

    reference_tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).select(
        "doc_id", "token_ids"
    )
    assert_rows_equal(
        tokens_df,
        [
            (row[0], reference_tokenizer.encode(row[1]).ids)
            for row in expected_by_stage[-1]
        ],
    )


def test_empty_input_produces_empty_output(spark, folder):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark, folder):
    docs_df = make_df(
        spark, DOCUMENT_SCHEMA, [UNLABELLED_ROW, make_document_row(1, "12", None)]
    )
    assert_rows_equal(
        corpus_pipeline.keep_known_languages(spark, docs_df, folder), [UNLABELLED_ROW]
    )
