"""Per-language word n-gram models with interpolated modified Kneser-Ney smoothing, trained on Spark.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

In the n-grams, each common word has its own symbol and every other word is mapped to its word shape, so the
n-grams model writing style. All rare words are also counted, with no limit on their number, and each gets a
share of its shape's probability according to its count.

An outlier scores as typical under a model that was trained on it. The corpus is therefore split into two folds,
with duplicates in the same fold, and each text is scored using the other fold's counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs, comma_separated, union_all
from hearthmart.llm.arrays import SortedHashArray, lengths_to_offsets, concat_ranges
from hearthmart.llm.events import count_events
from hearthmart.llm.ngrams import (
    LANGUAGE_MASK,
    LANGUAGE_SHIFT,
    MAX_LANGUAGES,
    NgramKeys,
    additive_weights,
    collect_languages,
)
from hearthmart.llm.tasks import scratch_tables, get_utf8_texts
from hearthmart.llm.words import END, SHAPES, Words
from hearthmart.sources.storage import materialize

_SHINGLE_WORDS = 3
_SYMBOL_BITS = 12
ALPHABET_SIZE = 1 << _SYMBOL_BITS

# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Pseudocount added to every word of a shape, and to one extra entry that represents unseen words.
SMOOTHING = 0.1

# Rare-word keys are negative. Language, fold and shape use the same bits as in an n-gram key; the hash fills the rest.
_RARE_WORD = -1 << 63
_SHAPE_MASK = LANGUAGE_MASK | SHAPES - 1

# Padding key, since a word has fewer keys than an n-gram. It has zero weight and the highest broadcast priority.
_PADDING = 0


def assign_folds(words: Words) -> np.ndarray:
    """Assign each text to fold 0 or 1 by its minimum shingle hash, which near-duplicates tend to share."""
    shingle_counts = np.maximum(words.counts - _SHINGLE_WORDS + 1, 1)
    min_hashes = np.minimum.reduceat(
        words.windows(_SHINGLE_WORDS, shingle_counts),
        lengths_to_offsets(shingle_counts)[:-1],
    )
    return min_hashes.view(np.int64) & 1


def _word_keys(words: Words, language_ids: np.ndarray) -> np.ndarray:
    hashes = (words.hashes >> 64 - LANGUAGE_SHIFT).view(np.int64)
    return hashes | np.repeat(language_ids << LANGUAGE_SHIFT, words.counts)


class Vocabulary:
    """Per-language symbol table: the end-of-text symbol, the word shapes, then the language's common words."""

    def __init__(self, languages: list[str | None], common_words: np.ndarray):
        common_words = np.sort(common_words)
        counts = np.bincount(common_words >> LANGUAGE_SHIFT, minlength=len(languages))
        self._numbers = {
            language: language_id for language_id, language in enumerate(languages)
        }
        self._symbols = SortedHashArray(common_words, concat_ranges(SHAPES, counts))

    def languages(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [self._numbers[language] for language in batch["lang"].to_pylist()],
            np.int64,
        )

    def symbols(
        self, words: Words, language_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's symbols, including its end symbol, and the per-text offsets."""
        symbols, is_common = self._symbols.look_up(_word_keys(words, language_ids))
        return words.with_ends(np.where(is_common, symbols, words.shapes))

    def ngrams(
        self, words: Words, language_ids: np.ndarray, folds: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram key ending at each symbol, and the per-text offsets. Texts are left-padded with ``END``.

        The keys encode each (language, fold) pair as a separate language id.
        """
        symbols, offsets = self.symbols(words, language_ids)
        ngrams = symbols
        for _ in range(order - 1):
            history = np.roll(ngrams, 1) << _SYMBOL_BITS
            history[offsets[:-1]] = END
            ngrams = history | symbols
        return (
            ngrams
            | np.repeat((2 * language_ids + folds) << LANGUAGE_SHIFT, words.counts + 1),
            offsets,
        )

    def events(
        self, words: Words, language_ids: np.ndarray, folds: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ``ngrams`` plus a key for each word mapped to its shape, and the per-text offsets."""
        ngrams, offsets = self.ngrams(words, language_ids, folds, order)
        symbols = ngrams & ALPHABET_SIZE - 1
        rare_idx = np.flatnonzero((symbols != END) & (symbols < SHAPES))
        hashes = words.with_ends(words.hashes.view(np.int64))[0]
        rare_keys = (
            _RARE_WORD
            | hashes.take(rare_idx) & ~_SHAPE_MASK
            | ngrams.take(rare_idx) & _SHAPE_MASK
        )
        return np.insert(ngrams, rare_idx, rare_keys), offsets + np.searchsorted(
            rare_idx, offsets
        )


def event_keys(keys: NgramKeys, events: np.ndarray) -> list[np.ndarray]:
    """Return the keys whose weights sum to each event's log probability. Rare words use a word key and a shape key."""
    is_rare_word = events < 0
    key_pairs = zip_longest(
        [events, events & _SHAPE_MASK], keys.keys_of(events), fillvalue=_PADDING
    )
    return [
        np.where(is_rare_word, word_key, ngram_key) for word_key, ngram_key in key_pairs
    ]


@dataclass(frozen=True)
class KneserNeyModel:
    """A broadcast ``Vocabulary`` and a materialized table with two additive weights per key.

    The first is the symbol weight, described in ``ngrams``; the second is the weight of a word within its shape.
    """

    vocabulary: Broadcast
    keys: NgramKeys
    weights: DataFrame


def train_kneser_ney(
    docs: DataFrame, order: int = 3, min_word_share: float = 0.0005
) -> KneserNeyModel:
    """Train a model per ``lang``, including null, on all words and n-grams of ``order`` (at most 4) in ``text``.

    A word is common if it accounts for at least ``min_word_share`` of its language's words in both folds.
    """
    if min_word_share * (ALPHABET_SIZE - SHAPES) < 1:
        raise ValueError(f"min_word_share must be at least 1/{ALPHABET_SIZE - SHAPES}")
    docs = docs.select("text", "lang")
    keys = NgramKeys(_SYMBOL_BITS, order)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _build_vocabulary(docs, min_word_share)
    )

    def extract_events(batch: pa.RecordBatch) -> np.ndarray:
        words = Words(get_utf8_texts(batch))
        return vocabulary.value.events(
            words, vocabulary.value.languages(batch), assign_folds(words), order
        )[0]

    with scratch_tables() as store:
        event_counts = store(count_events(docs, extract_events))
        ngram_counts = keys.with_parts(
            store(keys.all_lengths(event_counts.filter("key >= 0")))
        )
        ngrams = keys.with_parts(
            store(
                _apply_discounts(_with_continuation_counts(ngram_counts, order), keys)
            )
        )
        weights = additive_weights(
            _interpolate_probabilities(ngrams, order), backoffs=ngrams
        )
        weights = weights.selectExpr("key", "uses", "array(weight, 0D) AS weights")
        shape_weights = _compute_shape_weights(
            event_counts.filter("key < 0")
        ).selectExpr("key", "uses", "array(0D, weight) AS weights")
        return KneserNeyModel(
            vocabulary, keys, materialize(weights.unionByName(shape_weights))
        )


def _compute_shape_weights(rare_words: DataFrame) -> DataFrame:
    """Compute a ``weight`` for each rare word and each shape.

    The two sum to the word's log probability within its shape, centered on the mean over all occurrences of the shape.
    """
    rare_words = rare_words.selectExpr(
        "key", "uses", f"ln(1 + uses / {SMOOTHING}D) AS weight"
    )
    agg_exprs = exprs("sum(uses) AS uses", "-sum(uses * weight) / sum(uses) AS weight")
    shapes = rare_words.groupBy(*exprs(f"key & {_SHAPE_MASK}L AS key")).agg(*agg_exprs)
    padding = rare_words.sparkSession.sql(
        f"SELECT {_PADDING}L AS key, {1 << 61}L AS uses, 0D AS weight"
    )
    return union_all([rare_words, shapes, padding])


def _frequent_words(
    docs: DataFrame,
    empty_vocab: Vocabulary,
    should_count: Callable[[np.ndarray], np.ndarray],
    min_share: float,
) -> np.ndarray:
    """Return word keys whose counted occurrences reach ``min_share`` of their fold, at most ``1 / min_share`` each."""

    def extract_word_keys(batch: pa.RecordBatch) -> np.ndarray:
        words = Words(get_utf8_texts(batch))
        keys = _word_keys(words, 2 * empty_vocab.languages(batch) + assign_folds(words))
        return np.where(should_count(keys), keys, keys & LANGUAGE_MASK)

    counts = count_events(docs, extract_word_keys)
    fold_totals = (
        counts.groupBy(F.expr(f"key & {LANGUAGE_MASK}L"))
        .sum("uses")
        .toDF("half", "total")
    )
    is_frequent = F.expr(
        f"(key & {LANGUAGE_MASK}L) <=> half AND NOT key <=> half AND uses >= total * {min_share}D"
    )
    return (
        counts.join(F.broadcast(fold_totals), is_frequent).toArrow()["key"].to_numpy()
    )


def _build_vocabulary(docs: DataFrame, min_word_share: float) -> Vocabulary:
    """Build the exact vocabulary of common words without shuffling the rare ones.

    Batches where a word is below half the minimum share contribute less than half of its required count, so the
    first pass finds all candidates from the other batches, and the second counts them across all batches.
    Requiring a word to be frequent in both folds excludes words from a single heavily duplicated text.
    """

    def is_frequent_in_batch(keys: np.ndarray) -> np.ndarray:
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        folds = keys >> LANGUAGE_SHIFT
        return np.bincount(codes).take(codes) >= (
            np.bincount(folds) * min_word_share / 2
        ).take(folds)

    languages = collect_languages(docs, MAX_LANGUAGES // 2)
    empty_vocab = Vocabulary(languages, np.empty(0, np.int64))
    frequent_keys = _frequent_words(
        docs, empty_vocab, is_frequent_in_batch, min_word_share / 2
    )
    candidates = SortedHashArray(frequent_keys, np.ones(len(frequent_keys), bool))
    frequent_keys = _frequent_words(
        docs, empty_vocab, lambda keys: candidates.look_up(keys)[1], min_word_share
    )
    keys_without_fold = (
        frequent_keys >> LANGUAGE_SHIFT + 1 << LANGUAGE_SHIFT
    ) | frequent_keys & ~LANGUAGE_MASK
    words, fold_counts = np.unique(keys_without_fold, return_counts=True)
    return Vocabulary(languages, words[fold_counts == 2])


def _with_continuation_counts(ngrams: DataFrame, order: int) -> DataFrame:
    """Add ``adjusted`` counts: a lower-order n-gram counts its distinct preceding symbols, unless it starts a text."""
    use_raw_count = f"length = {order} OR (length > 1 AND oldest = {END})"
    return ngrams.selectExpr("*", f"if({use_raw_count}, uses, extensions) AS adjusted")


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` per language and n-gram length from the counts of counts 1 to 4."""
    counts_of_counts = ngrams.groupBy("language", "length").agg(
        *exprs(*(f"count_if(adjusted = {n}) AS n{n}" for n in range(1, 5)))
    )
    estimates = [
        f"{n} - try_divide({n + 1}D * n1 * n{n + 1}, (n1 + 2D * n2) * n{n})"
        for n in (1, 2, 3)
    ]
    all_valid = " AND ".join(
        f"{estimate} > 0 AND {estimate} < {n}"
        for n, estimate in enumerate(estimates, start=1)
    )
    fallback = comma_separated(f"{discount}D" for discount in FALLBACK_DISCOUNTS)
    discounts_sql = f"if({all_valid}, array({comma_separated(estimates)}), array({fallback})) AS discounts"
    return counts_of_counts.selectExpr("language", "length", discounts_sql)


def _apply_discounts(ngrams: DataFrame, keys: NgramKeys) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff`` weight.

    Window partitions are bounded because a context has at most one row per symbol.
    """
    context_window = "OVER (PARTITION BY context)"
    bucket = "int(least(adjusted, 3)) - 1"
    bucket_sizes = (
        f"count_if({bucket} = {n}) {context_window} AS in_band_{n}" for n in range(3)
    )
    with_totals = ngrams.selectExpr(
        "key",
        "uses",
        "adjusted",
        f"sum(adjusted) {context_window} AS total",
        *bucket_sizes,
    )
    total_discount = " + ".join(f"discounts[{n}] * in_band_{n}" for n in range(3))
    return (
        keys.with_parts(with_totals)
        .join(F.broadcast(_estimate_discounts(ngrams)), ["language", "length"])
        .selectExpr(
            "key",
            "uses",
            f"(adjusted - discounts[{bucket}]) / total AS own",
            f"({total_discount}) / total AS backoff",
        )
    )


def _interpolate_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's ``probability``, interpolating order by order starting from the uniform distribution."""
    levels = []
    for length in range(1, order + 1):
        level = ngrams.filter(f"length = {length}")
        if levels:
            level = level.join(
                levels[-1].selectExpr(
                    "key AS shorter", "probability AS shorter_probability"
                ),
                "shorter",
            )
        else:
            level = level.withColumn("shorter_probability", F.lit(1 / ALPHABET_SIZE))
        levels.append(
            level.selectExpr("*", "own + backoff * shorter_probability AS probability")
        )
    return union_all(levels)
