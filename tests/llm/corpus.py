"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

TEXT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "en": "th er ing and ly ed wh sh ea tion".split(),
    "de": "sch ung keit ein ge ver ä ß lich tz".split(),
    "es": "ción ñ ado ll rr os mente ue ja í".split(),
}


def words(count: int, seed: object, language: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: object, language: str = "en") -> str:
    return " ".join(words(word_count, seed, language))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return make_df(spark, TEXT_SCHEMA, enumerate(texts))


def with_extra_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append a literal column for each of `names`, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in names))
