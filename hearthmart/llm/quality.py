"""Document quality rules: symbol and repetition counts, and per-language perplexity bounds.

Text below its language's lower bound is too predictable to be prose (menus, keyword lists, all caps), and text
above the upper bound doesn't resemble the language (scrambled, garbled or mislabelled). Bounds are estimated from
the whole corpus and assume that most documents in each language are of good quality.

The main perplexity covers common words and the shapes of rare words. A second metric, word perplexity, covers rare
words given their shapes, as a multiple of the typical value for those shapes. It has its own upper bound, which
catches garbled words in well-formed sentences. If combined, each metric would mask the defects the other detects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs
from hearthmart.llm.arrays import mix64, concat_ranges, row_sums, run_start_mask
from hearthmart.llm.events import BROADCAST_NUMBERS, Events, sum_weights
from hearthmart.llm.kneser_ney import (
    ALPHABET_SIZE,
    KneserNeyModel,
    train_kneser_ney,
    event_keys,
    assign_folds,
)
from hearthmart.llm.tasks import (
    Columns,
    broadcast_if_few_rows,
    short_lived_shuffles,
    get_utf8_texts,
)
from hearthmart.llm.words import Words
from hearthmart.sources.storage import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))

# Histogram bins per unit of log perplexity. Binning lets medians be computed from a histogram alone.
_STEPS = 200

# Converts the median absolute deviation of a normal distribution to its standard deviation.
_MAD_TO_SIGMA = 1.4826

# Rare-word keys take more disk space than the text itself, so they are looked up over several passes.
_SCORING_PASSES = 4


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Bounds lie ``deviations`` robust standard deviations, and at least ``min_half_width``, on either side of
    the median log perplexity. Short texts have higher variance, so a text of n symbols gets an extra tolerance
    of ``slack / sqrt(n)``. A language with fewer than ``min_texts`` distinct texts has no bounds.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    deviations: float = 4.0
    min_half_width: float = 0.25
    slack: float = 3.0
    min_texts: int = 30


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in that text."""
    counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    hashes = words.windows(REPEAT_WINDOW, counts) ^ np.repeat(
        mix64(np.arange(len(counts))), counts
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[~run_start_mask(sorted_hashes)])
    ).to_numpy(zero_copy_only=False)
    repeat_starts = concat_ranges(words.bounds[:-1], counts)[is_repeated]
    is_covered = np.zeros(words.bounds[-1], bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return row_sums(is_covered, words.bounds)


def _compute_text_stats(texts: Sequence[bytes], words: Words) -> Columns:
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [*map(_count_duplicate_lines, texts)],
        "n_repeat_words": _count_repeated_words(words),
    }


def compute_quality_metrics(
    docs: DataFrame, model: KneserNeyModel, broadcast_threshold: int = BROADCAST_NUMBERS
) -> DataFrame:
    """Return ``doc_id``, ``lang``, the ``COUNT_COLUMNS``, ``log_perplexity`` and ``log_word_perplexity`` per row.

    ``model`` must cover every language in ``docs``.
    """

    def extract_events(batch: pa.RecordBatch) -> Events:
        texts = get_utf8_texts(batch)
        words = Words(texts)
        languages = vocabulary.value.languages(batch)
        opposite_folds = 1 - assign_folds(words)
        events, offsets = vocabulary.value.events(
            words, languages, opposite_folds, keys.length
        )
        return Events(
            events,
            offsets,
            {
                "doc_id": batch["doc_id"],
                "lang": batch["lang"],
                **_compute_text_stats(texts, words),
            },
        )

    vocabulary, keys = model.vocabulary, model.keys
    input_df = docs.select(F.col("doc_id").cast("long"), "text", "lang")
    schema = ", ".join(
        ["doc_id long, lang string", *(f"{name} long" for name in COUNT_COLUMNS)]
    )
    key_fn = partial(event_keys, keys)
    scored = sum_weights(
        input_df,
        extract_events,
        schema,
        model.weights,
        2,
        key_fn,
        broadcast_threshold,
        passes=_SCORING_PASSES,
    )
    return scored.selectExpr(
        "doc_id",
        "lang",
        *COUNT_COLUMNS,
        f"ln({ALPHABET_SIZE}) - sums[0] / (n_words + 1) AS log_perplexity",
        "-sums[1] / (n_words + 1) AS log_word_perplexity",
    )


def _with_median(histogram: DataFrame, value_expr: str, output_col: str) -> DataFrame:
    is_past_half = f"2 * sum(count) OVER (PARTITION BY lang ORDER BY {value_expr}) >= sum(count) OVER (PARTITION BY lang)"
    candidates = histogram.selectExpr(
        "*", f"if({is_past_half}, {value_expr}, NULL) AS {output_col}"
    )
    return candidates.withColumn(
        output_col, F.expr(f"min({output_col}) OVER (PARTITION BY lang)")
    )


def compute_perplexity_bounds(
    metrics: DataFrame, rules: QualityRules, column: str = "log_perplexity"
) -> DataFrame:
    """Return ``lower`` and ``upper`` bounds of ``column`` per ``lang``. Duplicates score the same and count once."""
    distinct_scores = metrics.selectExpr(
        "lang", "n_words", f"round({column}, 9) AS log_perplexity"
    ).distinct()
    histogram = distinct_scores.groupBy(
        "lang", F.expr(f"bigint(round(log_perplexity * {_STEPS})) AS step")
    ).count()
    histogram = _with_median(
        _with_median(histogram, "step", "middle"), "abs(step - middle)", "spread"
    )
    half_width = f"greatest(max(spread) * {rules.deviations * _MAD_TO_SIGMA / _STEPS}D, {rules.min_half_width}D)"
    median = f"max(middle) / {_STEPS}"
    aggregations = exprs(
        f"{median} - {half_width} AS lower",
        f"{median} + {half_width} AS upper",
        "sum(count) AS texts",
    )
    return (
        histogram.groupBy("lang")
        .agg(*aggregations)
        .filter(f"texts >= {rules.min_texts}")
        .drop("texts")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``reason``, perplexities and bounds per row.

    ``base_failed`` flags documents that are too short or too repetitive; these are excluded when estimating bounds.
    If no ``model`` is given, one is trained on ``docs``. Null text is treated as empty and a null ``lang`` as its
    own language. Duplicate rows are each counted and returned. Only ``doc_id``, ``text`` and ``lang`` are read.

    ``unjudged`` flags rows kept only because their language has too few texts to estimate bounds. Other languages'
    bounds can't serve as a fallback, because good text scores as poorly as junk under another language's model.
    """
    is_short = f"n_words < {rules.min_words}"
    with short_lived_shuffles(docs.sparkSession):
        metrics = compute_quality_metrics(docs, model or train_kneser_ney(docs))
    metrics = metrics.selectExpr(
        "*",
        f"{is_short} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    )
    base_passed = metrics.filter("NOT base_failed")
    bounds = materialize(
        compute_perplexity_bounds(base_passed, rules)
    ).withColumnRenamed("lang", "band_lang")
    word_bounds = materialize(
        compute_perplexity_bounds(base_passed, rules, "log_word_perplexity")
    )
    word_bounds = word_bounds.selectExpr("lang AS word_lang", "upper AS word_upper")
    tolerance = f"{rules.slack}D / sqrt(n_words + 1)"
    reason = f"""CASE
        WHEN {is_short} THEN 'too_short'
        WHEN base_failed THEN 'repetitive'
        WHEN log_perplexity < lower - {tolerance} THEN 'low_perplexity'
        WHEN log_perplexity > upper + {tolerance} THEN 'high_perplexity'
        WHEN log_word_perplexity > word_upper + {tolerance} THEN 'high_word_perplexity'
    END"""
    with_bounds = metrics.join(
        F.broadcast(bounds), F.expr("lang <=> band_lang"), "left"
    )
    return with_bounds.join(
        F.broadcast(word_bounds), F.expr("lang <=> word_lang"), "left"
    ).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        f"{reason} IS NULL AS kept",
        f"{reason} AS reason",
        "NOT base_failed AND upper IS NULL AS unjudged",
        "exp(log_perplexity) AS perplexity",
        "exp(lower) AS lower_perplexity",
        "exp(upper) AS upper_perplexity",
        "exp(log_word_perplexity) AS word_perplexity",
        "exp(word_upper) AS upper_word_perplexity",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop rows rejected by ``evaluate_quality``, keeping ``unjudged`` ones. Matches on text and language, not ID."""
    content_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")), docs["lang"])
    evaluated = evaluate_quality(
        docs.select(content_hash.alias("doc_id"), "text", "lang"), rules
    )
    rejected = broadcast_if_few_rows(
        materialize(evaluated.filter("NOT kept").select("doc_id").distinct())
    )
    return docs.join(rejected, content_hash == rejected["doc_id"], "left_anti")
