"""Encode n-grams as 64-bit keys, using a bit layout shared by Spark expressions and NumPy.

From the least significant bit, a key holds 48 bits of symbols (most recent in the lowest bits), 11 bits for
the language, 3 bits for the number of symbols, and a 1-bit context flag.

A back-off model is stored as additive weights. A context's weight is its log back-off factor, and an
n-gram's weight is its log probability minus the backed-off log probability. The log probability of a symbol
is then the uniform log probability plus the weights of all n-grams that end at it and all contexts that
end just before it. Weight lookups are independent, so the model can be partitioned arbitrarily.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hearthmart.functions.sql import exprs, union_all

LANGUAGE_SHIFT = 48
MAX_LANGUAGES = 1 << 11
LANGUAGE_MASK = (MAX_LANGUAGES - 1) << LANGUAGE_SHIFT

_LENGTH_SHIFT = 59
_CONTEXT_FLAG = 1 << 62


def collect_languages(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> list[str | None]:
    """Return the sorted distinct ``lang`` values, null last. Raise if there are more than ``max_languages``."""
    languages = [
        row.lang
        for row in docs.select("lang").distinct().limit(max_languages + 1).collect()
    ]
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; it should name languages"
        )
    return sorted(languages, key=lambda language: (language is None, language))


@dataclass(frozen=True)
class NgramKeys:
    """Key layout for up to ``length`` symbols of ``bits`` bits. An event is a full-length key with no length field."""

    bits: int
    length: int

    def __post_init__(self):
        if not 0 < self.bits * self.length <= LANGUAGE_SHIFT:
            raise ValueError(
                f"N-grams must have 1 to {LANGUAGE_SHIFT // self.bits} symbols, not {self.length}"
            )

    def _mask(self, length: int) -> int:
        return (1 << self.bits * length) - 1

    def keys_of(self, events: np.ndarray) -> list[np.ndarray]:
        """Return the n-gram and context keys needed to compute the log probability of each event's last symbol."""
        language = events & LANGUAGE_MASK
        history = events >> self.bits
        keys = []
        for length in range(1, self.length + 1):
            tag = language | length << _LENGTH_SHIFT
            keys += [
                tag | events & self._mask(length),
                tag | _CONTEXT_FLAG | history & self._mask(length - 1),
            ]
        return keys

    def all_lengths(self, events: DataFrame) -> DataFrame:
        """Roll up materialized event counts into ``key``, ``uses`` and ``extensions`` for every n-gram order."""
        levels = [
            events.selectExpr(
                f"key | {self.length << _LENGTH_SHIFT}L AS key",
                "uses",
                "0L AS extensions",
            )
        ]
        for _ in range(self.length - 1):
            by_suffix = self.with_parts(levels[-1]).groupBy(*exprs("shorter AS key"))
            levels.append(
                by_suffix.agg(*exprs("sum(uses) AS uses", "count(*) AS extensions"))
            )
        return union_all(levels)

    def with_parts(self, ngrams: DataFrame) -> DataFrame:
        """Add each key's ``language``, ``length``, ``context``, ``oldest`` symbol and suffix key (``shorter``)."""
        shift = f"{self.bits} * (length - 1)"
        suffix_mask = f"(shiftleft(1L, {shift}) - 1)"
        tag = f"(key & {-1 << LANGUAGE_SHIFT}L)"
        return ngrams.selectExpr(
            "*",
            f"int(shiftright(key & {LANGUAGE_MASK}L, {LANGUAGE_SHIFT})) AS language",
            f"int(shiftright(key, {_LENGTH_SHIFT})) AS length",
        ).selectExpr(
            "*",
            f"shiftright(key, {shift}) & {self._mask(1)} AS oldest",
            f"{tag} | {_CONTEXT_FLAG}L | (shiftright(key, {self.bits}) & {suffix_mask}) AS context",
            f"({tag} - {1 << _LENGTH_SHIFT}L) | (key & {suffix_mask}) AS shorter",
        )


def additive_weights(ngrams: DataFrame, backoffs: DataFrame) -> DataFrame:
    """Return the ``key``, ``uses`` and natural-log ``weight`` of every n-gram and context.

    ``ngrams`` provides each n-gram's ``probability``, its ``shorter_probability`` and its context's ``backoff``.
    ``backoffs`` has the same rows, but of these three columns it only needs ``backoff``.
    """
    aggregations = exprs("sum(uses) AS uses", "ln(max(backoff)) AS weight")
    context_weights = backoffs.groupBy(*exprs("context AS key")).agg(*aggregations)
    ngram_weights = ngrams.selectExpr(
        "key", "uses", "ln(probability / (backoff * shorter_probability)) AS weight"
    )
    return ngram_weights.unionByName(context_weights)
