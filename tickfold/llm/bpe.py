"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

Spark counts words across all documents. The most frequent are encoded once and compiled into a
transducer that each executor memory-maps, so BPE merges only run on out-of-lexicon words. Token ids
match those of the tokenizers library regardless of the lexicon's contents.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, desc, octet_length

from tickfold.llm.arrays import counts_to_offsets, to_list_array
from tickfold.llm.batches import with_kernel_columns, map_batches
from tickfold.llm.lexicon import Lexicon
from tickfold.llm.word_bpe import SHORT_WORD_BYTES, WordBpe
from tickfold.llm.words import ASCII_WHITESPACE, split_words
from tickfold.storage.files import Location, new_scratch_path


@dataclass(frozen=True)
class Encoder:
    """A tokenizer and the name of its lexicon file, distributed to executors via `SparkFiles`."""

    tokenizer: WordBpe
    lexicon_file: str

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch, pre-tokenizing each distinct whitespace-delimited segment only once."""
        segments, offsets = split_words(texts, ASCII_WHITESPACE)
        segment_dict = segments.dictionary_encode()
        segment_words = self.tokenizer.words(segment_dict.dictionary)
        words = segment_words.values.dictionary_encode()
        ids_by_segment = _concat_lists(
            self._word_ids(words.dictionary).take(words.indices), segment_words.offsets
        )
        return _concat_lists(ids_by_segment.take(segment_dict.indices), offsets)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        lexicon = Lexicon.memory_map(SparkFiles.get(self.lexicon_file))
        in_lexicon, lexicon_ids, lexicon_word_idx = lexicon.transduce(words)
        missing_idx = np.flatnonzero(~in_lexicon)
        merged_ids, merged_word_idx = self.tokenizer.merge(words.take(missing_idx))
        word_idx = np.concatenate([lexicon_word_idx, missing_idx[merged_word_idx]])
        ids = np.concatenate([lexicon_ids, merged_ids], dtype=np.int32)[
            np.argsort(word_idx, stable=True)
        ]
        return to_list_array(
            ids, counts_to_offsets(np.bincount(word_idx, minlength=len(words)))
        )


def count_words(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Return each `word` that the tokenizer finds in `text` and its `count` over all documents."""

    def kernel(texts: pa.Array) -> list:
        segments, segment_counts = (
            split_words(texts, ASCII_WHITESPACE)[0].value_counts().flatten()
        )
        segment_words = tokenizer.words(segments)
        words = segment_words.values.dictionary_encode()
        counts = np.zeros(len(words.dictionary), np.int64)
        np.add.at(
            counts,
            words.indices,
            segment_counts.take(segment_words.value_parent_indices()).to_numpy(),
        )
        return [words.dictionary, counts]

    partial_counts = map_batches(docs.select("text"), kernel, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def compile_encoder(
    docs: DataFrame, tokenizer: WordBpe, lexicon_words: int = 65_536
) -> Encoder:
    """Compile the `lexicon_words` most frequent words in `docs` and ship them to the executors.

    Ties are broken lexicographically. Empty input yields a lexicon of only the special tokens.
    """
    spark = docs.sparkSession
    short_words = count_words(docs, tokenizer).filter(
        octet_length("word") <= SHORT_WORD_BYTES
    )
    top_words = (
        short_words.orderBy(desc("count"), "word").limit(lexicon_words).select("word")
    )
    words = top_words.toArrow()["word"].combine_chunks()
    ids_by_word = [[] for _ in words]
    for token_id, word_idx in zip(
        *(values.tolist() for values in tokenizer.merge(words))
    ):
        ids_by_word[word_idx].append(token_id)
    special_entries = {
        token: [token_id] for token, token_id in tokenizer.special_ids.items()
    }
    lexicon = Lexicon.compile(
        dict(zip(words.to_pylist(), ids_by_word)) | special_entries
    )

    file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
    location = Location(spark, new_scratch_path(spark, "lexicon")) / file_name
    location.write_bytes(lexicon.to_bytes())
    spark.sparkContext.addFile(location.uri())
    return Encoder(tokenizer, file_name)


def encode(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add `token_ids` by encoding `text` without truncation, padding or added special tokens.

    Null, empty or blank text yields no ids. A special token that appears literally in the text maps
    to its id. Rows are encoded independently, so duplicates are preserved and empty input gives
    empty output. An existing `token_ids` column is replaced.
    """
    return with_kernel_columns(
        docs, "text", lambda texts: [encoder.ids(texts)], "token_ids array<int>"
    )


def decode(df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add `decoded`, the tokens of `token_ids` joined by spaces, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped.
    """
    ids = coalesce("token_ids", array())
    return with_kernel_columns(
        df, ids, lambda id_lists: [tokenizer.decode(id_lists)], "decoded string"
    )


def encode_and_decode(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Run `encode` and `decode` in a single kernel, avoiding a round trip through the JVM."""

    def kernel(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.ids(texts)
        return [ids, encoder.tokenizer.decode(ids)]

    return with_kernel_columns(
        docs, "text", kernel, "token_ids array<int>, decoded string"
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `offsets` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
