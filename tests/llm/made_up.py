"""Synthetic test data and DataFrame helpers."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """size target rate seed copies doc key uses sums row_id spans score kept part content turns digest check
    cell tokens component_id n_links point space leaves is_copy is_repeated sequence_id pieces a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "É é\xa0É \x1c\x85",
    "a\x00 a a\x00\x00",
    "😀 食事 \ufeff😀",
    "y" * 50_000,
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows``, padding short rows with nulls and adding ``CONFLICTING_COLUMN_NAMES``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    df = spark.createDataFrame(arrow_table, spark_schema).repartition(partitions)
    return df.withColumns(
        {name: F.lit("unrelated") for name in CONFLICTING_COLUMN_NAMES}
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return table(spark, rows, DOCUMENT_SCHEMA, partitions)


def generate_prose(
    rng: random.Random,
    num_sentences: int,
    syllables: str = "ka lo mi ten su ra ve don pli",
) -> str:
    """Generate templated sentences that mix English function words with random pseudowords."""

    def generate_word() -> str:
        return "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))

    def generate_sentence() -> str:
        phrases = [
            f"{rng.choice(['of', 'in', 'with', 'for'])} {rng.choice(['the', 'a'])} {generate_word()}"
            for _ in "ab"
        ]
        verb = rng.choice(["is", "was", "has"])
        return (
            " ".join(
                [
                    rng.choice(["The", "A", "This"]),
                    generate_word(),
                    verb,
                    *phrases[: rng.randint(1, 2)],
                ]
            )
            + "."
        )

    return " ".join(generate_sentence() for _ in range(num_sentences))
