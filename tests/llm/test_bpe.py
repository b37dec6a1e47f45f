"""Tests for lexicon-based BPE, using the `tokenizers` library as the reference."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tickfold.llm import bpe
from tickfold.llm.lexicon import Lexicon
from tickfold.llm.vocabularies import vocabulary_path
from tickfold.llm.word_bpe import WordBpe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\xa0　\x85",
    "It's THEY'RE 'll ''d 3.14 ½ x²",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ ǅ é ́a ≮ 가",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|≯ <|endoftext|",
    "中文 😀👨‍👩‍👧 \x00\x1c\x7f​﻿ \U000e0001",
    "".join(f"{chr(code_point)} a{chr(code_point)}b " for code_point in range(0x300)),
    " ".join(
        chr(code_point).join(["", "", "a", "1", ".", ""]) for code_point in range(0x300)
    ),
    "a" * 5001 + " " + "!" * 63 + " " + "ab" * 32,
    "".join(random.Random(0).choices("etaoinshé", k=30_000)),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def tokenizer():
    return WordBpe.from_file(vocabulary_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder(spark, tokenizer):
    docs = make_documents_df(
        spark, [generate_text(3000, 0, lang) for lang in SYLLABLES] + EDGE_CASE_TEXTS
    )
    return bpe.compile_encoder(
        with_extra_columns(docs, ["word", "count"]), tokenizer, lexicon_words=500
    )


def test_encode_and_decode_match_reference_tokenizer(spark, encoder, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(150_000, 1, "de").title(),
        generate_text(500, 1, "es"),
    ]
    rows = [*enumerate(texts), *[(None, "a repeated row")] * 2]
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (*row, ids, library.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, expected_ids)
    ]
    docs = with_extra_columns(
        make_df(spark, TEXT_SCHEMA, rows), ["token_ids", "decoded"]
    )
    assert_rows_equal(bpe.encode_and_decode(docs, encoder), expected)
    assert_rows_equal(
        bpe.decode(bpe.encode(docs, encoder), encoder.tokenizer), expected
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aeh'st Σ́İ1."), max_size=5))
def test_encoding_arbitrary_text_matches_reference_tokenizer(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.ids(pa.array(texts, pa.string())).to_pylist() == expected


def test_custom_word_pattern_applies_to_plain_text(tokenizer):
    chunks = pa.array(["In1984,", "it's"])
    custom_tokenizer = replace(tokenizer, word_pattern=r"\p{L}+|\p{N}+")
    assert custom_tokenizer.words(chunks).to_pylist() == [["in", "1984"], ["it", "s"]]
    assert tokenizer.words(chunks).to_pylist() == [["in", *"1984", ","], ["it", "'s"]]


def test_words_are_counted_after_normalising(spark, tokenizer):
    counts_df = bpe.count_words(
        make_documents_df(spark, ["The the, THE", None, "the it's"]), tokenizer
    )
    assert_rows_equal(counts_df, [("the", 4), (",", 1), ("it", 1), ("'s", 1)])


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    token_ids_df = make_df(
        spark, "token_ids array<int>", [(None,), ([],), ([-1, 320, None, 10**6],)]
    )
    assert_rows_equal(
        bpe.decode(token_ids_df, tokenizer).select("decoded"),
        [("",), ("",), ("a</w>",)],
    )


def test_encoder_compiled_from_empty_table_still_encodes(spark, tokenizer):
    encoder = bpe.compile_encoder(make_documents_df(spark, []), tokenizer)
    assert bpe.encode(make_documents_df(spark, []), encoder).isEmpty()
    assert encoder.ids(pa.array(["A<|endoftext|>"])).to_pylist() == [[320, 49407]]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word-end marks"):
        WordBpe.from_file(vocabulary_path("byte_bpe_50k.json"))


WORDS = st.text("abé", min_size=1, max_size=5)


@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), min_size=1, max_size=4)),
    st.lists(WORDS),
)
def test_lexicon_contains_exactly_its_entries(entries, extra_words):
    words = [*entries, *extra_words]
    is_known, ids, word_indices = Lexicon.compile(entries).transduce(
        pa.array(words, pa.string())
    )
    assert is_known.tolist() == [word in entries for word in words]
    ids_per_word = [ids[word_indices == i].tolist() for i in range(len(words))]
    assert ids_per_word == [entries.get(word, []) for word in words]


def test_lexicon_shares_suffix_states_and_supports_memory_mapping(tmp_path):
    suffix_ids = {"ing": 1, "ed": 2}
    entries = {
        f"{prefix}alk{suffix}": [ord(prefix), id_]
        for prefix in "bctw"
        for suffix, id_ in suffix_ids.items()
    }
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())
    lexicon = Lexicon.memory_map(str(tmp_path / "lexicon"))
    # States: start, end, and one each after the prefix, "a", "l", "k", "i", "n", "e" and "g"/"d".
    assert lexicon.states == 10 and not lexicon.targets.flags.writeable
    assert np.array_equal(lexicon.transduce(pa.array(["walked"]))[1], [ord("w"), 2])
