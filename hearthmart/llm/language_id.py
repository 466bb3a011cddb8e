"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in
which it was observed, after an escape from each longer one. Escapes follow method C with full exclusion
(Moffat, "Implementing the PPM Data Compression Scheme", 1990). Counts are not updated during encoding, so a
text's code length depends only on that text. The predicted language is the one with the shortest code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs
from hearthmart.llm.arrays import lengths_to_offsets, byte_windows
from hearthmart.llm.events import BROADCAST_NUMBERS, Events, count_events, sum_weights
from hearthmart.llm.ngrams import (
    LANGUAGE_MASK,
    LANGUAGE_SHIFT,
    NgramKeys,
    additive_weights,
    collect_languages,
)
from hearthmart.llm.tasks import scratch_tables, get_utf8_texts
from hearthmart.sources.storage import materialize

UNDETERMINED = "und"

# 256 byte values plus an end marker. The final escape falls back to a uniform distribution over these.
ALPHABET_SIZE = 257

# This byte never occurs in UTF-8, so it can pad the contexts at the start of a text.
_START_PADDING = b"\xff" * 7


@dataclass(frozen=True)
class ContextTrees:
    """Context trees for all ``languages`` in one materialized table, with a weight per language for each key."""

    languages: list[str]
    keys: NgramKeys
    weights: DataFrame


def _byte_ngrams(texts: Sequence[bytes], length: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte of each text."""
    ngrams = np.concatenate(
        [byte_windows(_START_PADDING + text, ">i8") for text in texts], dtype=np.int64
    )
    ngrams &= (1 << 8 * length) - 1
    return ngrams


def train_language_identifier(docs: DataFrame, order: int = 4) -> ContextTrees:
    """Train a PPM model per ``lang`` on the full ``text``, with contexts of up to ``order`` bytes (at most 5).

    Rows with a null ``lang`` or a null or empty text are ignored; duplicate rows are counted each time.
    """
    keys = NgramKeys(bits=8, length=order + 1)
    labelled_docs = docs.select("text", "lang").filter(
        "lang IS NOT NULL AND text <> ''"
    )
    languages = collect_languages(labelled_docs)
    language_bits = {
        language: language_id << LANGUAGE_SHIFT
        for language_id, language in enumerate(languages)
    }

    def extract_events(batch: pa.RecordBatch) -> np.ndarray:
        texts = get_utf8_texts(batch)
        ngrams = _byte_ngrams(texts, keys.length)
        ngrams |= np.repeat(
            [language_bits[language] for language in batch["lang"].to_pylist()],
            [*map(len, texts)],
        )
        return ngrams

    with scratch_tables() as store:
        counts = keys.with_parts(
            keys.all_lengths(store(count_events(labelled_docs, extract_events)))
        )
        ngrams = store(_with_escapes(store(_with_context_totals(counts))))
        weights = additive_weights(ngrams, backoffs=ngrams)
        return ContextTrees(
            languages, keys, materialize(_pivot_by_language(weights, len(languages)))
        )


def _with_context_totals(counts: DataFrame) -> DataFrame:
    """Add per-context escape and total counts. Method C counts one escape per distinct byte seen in the context."""
    return counts.selectExpr(
        "key",
        "uses",
        "context",
        "shorter",
        "count(*) OVER (PARTITION BY context) AS escapes",
        "sum(uses + 1) OVER (PARTITION BY context) AS total",
    )


def _with_escapes(ngrams: DataFrame) -> DataFrame:
    """Add probabilities and backoff weights, renormalizing the shorter context to exclude bytes seen in this one."""
    lower_order = ngrams.selectExpr(
        "key AS shorter", "uses AS shorter_uses", "total AS shorter_total"
    )
    joined = ngrams.join(lower_order, "shorter", "left").fillna(
        {"shorter_uses": 1, "shorter_total": ALPHABET_SIZE}
    )
    return joined.selectExpr(
        "key",
        "uses",
        "context",
        "uses / total AS probability",
        "shorter_uses / shorter_total AS shorter_probability",
        "escapes / total * shorter_total / (shorter_total - sum(shorter_uses) OVER (PARTITION BY context)) AS backoff",
    )


def _pivot_by_language(weights: DataFrame, num_languages: int) -> DataFrame:
    """Pivot the weights to one row per key, so that a single lookup covers all languages."""
    language_id = f"int(shiftright(key & {LANGUAGE_MASK}L, {LANGUAGE_SHIFT}))"
    return (
        weights.selectExpr(
            f"key & {~LANGUAGE_MASK}L AS key",
            "uses",
            f"struct({language_id}, weight) AS entry",
        )
        .groupBy("key")
        .agg(
            *exprs(
                "sum(uses) AS uses", "map_from_entries(collect_list(entry)) AS known"
            )
        )
        .selectExpr(
            "key",
            "uses",
            f"transform(sequence(0, {num_languages - 1}), n -> coalesce(known[n], 0D)) AS weights",
        )
    )


def identify_languages(
    docs: DataFrame, trees: ContextTrees, broadcast_numbers: int = BROADCAST_NUMBERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and ``code_bits``, the code length per language.

    The score is the predicted language's posterior probability under a uniform prior; ties go to the first
    language in order. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Only ``doc_id`` and ``text`` are read, and the id is only passed through.
    """

    def extract_events(batch: pa.RecordBatch) -> Events:
        texts = get_utf8_texts(batch)
        lengths = [*map(len, texts)]
        columns = {
            "doc_id": batch["doc_id"],
            "has_letter": batch["has_letter"],
            "n_bytes": lengths,
        }
        return Events(
            _byte_ngrams(texts, keys.length), lengths_to_offsets(lengths), columns
        )

    keys = trees.keys
    languages = F.lit(trees.languages).cast("array<string>")
    inputs = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.col("text").rlike(r"\p{L}").alias("has_letter"),
    )
    schema = "doc_id long, has_letter boolean, n_bytes long"
    num_languages = len(trees.languages)
    scored = sum_weights(
        inputs,
        extract_events,
        schema,
        trees.weights,
        max(num_languages, 1),
        keys.keys_of,
        broadcast_numbers,
    )
    code_bits = F.expr(
        f"transform(slice(sums, 1, {num_languages}), weight -> (n_bytes * ln({ALPHABET_SIZE}) - weight) / ln(2))"
    )
    has_prediction = F.col("has_letter") & F.col("least").isNotNull()
    prediction = F.element_at(languages, F.expr("int(array_position(bits, least))"))
    posterior = F.expr(
        "1 / aggregate(bits, 0D, (odds, length) -> odds + pow(2, least - length))"
    )
    return (
        scored.withColumn("bits", code_bits)
        .withColumn("least", F.array_min("bits"))
        .select(
            "doc_id",
            F.when(has_prediction, prediction)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(has_prediction, posterior).otherwise(0.0).alias("score"),
            F.map_from_arrays(languages, "bits").alias("code_bits"),
        )
    )
