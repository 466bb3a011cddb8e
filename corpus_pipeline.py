"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the columns of ``docs``,
including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.llm.jaccard_join import drop_near_duplicates
from hearthmart.llm.mixing import mix_sources
from hearthmart.llm.packing import pack_documents
from hearthmart.llm.pii import redact_personal_data
from hearthmart.llm.quality import drop_low_quality
from hearthmart.llm.queries import RECIPE, read_table, get_tokenizer_path
from hearthmart.sources.storage import make_scratch_folder, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive, or outside their perplexity range."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Rows with no words or no ID are not clustered."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type label and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target. Copies keep their ``doc_id``."""
    return mix_sources(docs, RECIPE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2048 token IDs, recording the segments in each.

    Every copy of a document is packed, and null text is treated as empty.
    """
    return pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
