"""Queries that run each operator with its production settings on a full table in ``data_dir``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.llm import pii
from hearthmart.llm.embedding_dedup import near_duplicate_vectors
from hearthmart.llm.html_text import extract_text
from hearthmart.llm.jaccard_join import near_duplicate_groups
from hearthmart.llm.language_id import identify_languages, train_language_identifier
from hearthmart.llm.lm_scoring import score_documents, train_language_model
from hearthmart.llm.mixing import MixConfig, plan_mix
from hearthmart.llm.packing import list_pieces, pack_documents
from hearthmart.llm.quality import evaluate_quality

RECIPE = MixConfig(weights=(3, 1, 2), budget=1.5, max_rate=2)
TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the number of words sampled from it."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), RECIPE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts and digest for the base PII kinds, and all spans as ``kind:start:end``."""

    def filter_spans(recognizer: pii.Recognizer) -> Column:
        return F.filter("spans", lambda span: span["kind"] == recognizer.kind)

    def format_spans(recognizers: Sequence[pii.Recognizer]) -> Column:
        spans = F.concat(*map(filter_spans, recognizers))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(base)).cast("long").alias(f"n_{base.kind}")
            for base in pii.BASE_RECOGNIZERS
        ),
        F.sha2(format_spans(pii.BASE_RECOGNIZERS), 256).alias("base_sha256"),
        format_spans(pii.RECOGNIZERS).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links, group and keep flag at cosine similarity 0.93 within its label."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at Jaccard similarity 0.85 over four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    predicted = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token IDs."""
    pieces = list_pieces(
        pack_documents(
            read_table(spark, data_dir, "documents"), get_tokenizer_path(tokenizer_dir)
        )
    )
    checksum = "crc32(token_ids) AS ids_crc32"
    return pieces.selectExpr(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and recurrent models. A tenth are ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 10)
    scored = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages"))
