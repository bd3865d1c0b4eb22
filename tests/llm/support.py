"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "Ünï cödé 😀 \x00 end", "12 34 !!"]

SYLLABLES = {
    "de": "sch ung keit ein ber ü ich tz".split(),
    "en": "th ing wh ly ed sh ea ble".split(),
    "fr": "eau oi eux é ç ier ment que".split(),
    "ru": "ов ка ни ст ер по ль ж".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate space-separated random words from the given language's syllables."""
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after `num_edits` random word replacements."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def table(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with columns `doc_id`, `text`, `lang` and `source`."""
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names.split(), F.lit("unrelated")))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
