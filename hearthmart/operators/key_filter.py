"""Bloom filters that select the candidate rows for an exact join or aggregation, so the rest skip the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs, comma_separated, union_all
from hearthmart.operators.ordering import ROWS_PER_TASK
from hearthmart.operators.sizing import with_bounded_task_size, is_large
from hearthmart.sources.storage import materialize

# Maximum size of the broadcast filter in 64-bit words, regardless of the number of keys.
WORDS = 1 << 19

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def _with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", f"xxhash64({comma_separated(key)}) AS _hash")


def _with_bit_positions(hashed: DataFrame) -> DataFrame:
    return hashed.selectExpr(
        "*",
        f"pmod(shiftright(_hash, 18), {WORDS}) AS _word",
        f"{_BIT_MASK_SQL} AS _own_bits",
    )


def _words(hashed: DataFrame, *extra_aggs: str) -> DataFrame:
    return (
        _with_bit_positions(hashed)
        .groupBy("_word")
        .agg(*exprs("bit_or(_own_bits) AS _bits", *extra_aggs))
    )


class KeyBloomFilter:
    """A Bloom filter on key columns, with possible false positives but no false negatives.

    Rows with the same key get the same result, and nulls in a key compare as equal.
    The filtered rows must have key columns with the same names and types.
    """

    def __init__(self, key: Sequence[str], words: DataFrame):
        self.key = key
        self.words = words

    @classmethod
    def of(cls, keys: DataFrame) -> KeyBloomFilter:
        return cls(keys.columns, _words(_with_key_hash(keys, keys.columns)))

    @classmethod
    def of_repeats(cls, keys: DataFrame) -> KeyBloomFilter:
        """Build a filter of the duplicated keys. ``most_copies`` is the highest row count among each word's keys."""
        duplicate_hashes = (
            _with_key_hash(with_bounded_task_size(keys), keys.columns)
            .groupBy("_hash")
            .count()
            .filter("count > 1")
        )
        return cls(
            keys.columns,
            materialize(_words(duplicate_hashes, "max(count) AS most_copies")),
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        return self._where(rows, "IS TRUE")

    def failing(self, rows: DataFrame) -> DataFrame:
        return self._where(rows, "IS NOT TRUE")

    def _where(self, rows: DataFrame, predicate: str) -> DataFrame:
        words = F.broadcast(self.words.select("_word", "_bits"))
        probed = _with_bit_positions(_with_key_hash(rows, self.key)).join(
            words, "_word", "left"
        )
        return probed.filter(f"((_bits & _own_bits) = _own_bits) {predicate}").select(
            *rows.columns
        )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], *other_tables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose ``key`` is known to be unique across ``rows`` and ``other_tables``, and the rest.

    Only key hashes are shuffled to find the duplicate candidates. These are repartitioned by key so that no task
    sorts a whole file split of them, unless a key is so hot that it is better aggregated before the shuffle.
    A small table isn't worth the extra pass, so all its rows are returned as candidates.
    """
    if not is_large(rows):
        return rows.filter("false"), rows
    duplicate_filter = KeyBloomFilter.of_repeats(
        union_all(table.select(*key) for table in (rows, *other_tables))
    )
    candidates = duplicate_filter.passing(rows)
    if duplicate_filter.words.filter(f"most_copies > {ROWS_PER_TASK}").isEmpty():
        candidates = candidates.repartition(*key)
    return duplicate_filter.failing(rows), candidates
