"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    *"content_hash own_hash found suspect sieve_bits row size total range amount target positions taken".split(),
    *"host path rule verdict shard slot lane group_key count digest component tokens n_shingles set".split(),
    *"seeds n_words contaminated n_tokens score predicted label kept removed packed start copies thread".split(),
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, set to the literal ``mine``, to test for name collisions."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "vas",
        "é",
        "ßo",
        "ni",
        "or",
        "the",
        "qu",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, blanks, special characters, very long texts and words, and a duplicate row and id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "One"),
        (9005, "nul\x00byte no\xa0break ÉCOLE école 😀 日本語"),
        (9006, generate_text(9006, 60_000)),
        (9007, "x" * 70_000),
        (9008, generate_text(9008, 80)),
        (9008, generate_text(9008, 80)),
        (9009, generate_text(1009, 70)),
        (9009, generate_text(2009, 70)),
        (None, generate_text(9010, 50)),
        (None, None),
        (-9011, generate_text(9011, 4)),
    ]
