"""Count text events (words or n-grams, as 64-bit integers) and sum model weights over them.

Models of any size are supported. The most frequently used weights are broadcast as a size-limited
sorted hash array, and keys missing from it are resolved by a join against the remaining weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs, comma_separated, union_all
from hearthmart.llm.arrays import (
    SortedHashArray,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    row_sums,
    run_offsets,
)
from hearthmart.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    rebatch_by_size,
    map_batches,
    scratch_tables,
)
from hearthmart.sources.storage import materialize

# Maximum number of values (keys plus weights) to broadcast: 16 MB.
BROADCAST_NUMBERS = 2_000_000

_EVENTS_PER_PARTIAL_COUNT = 6_000_000


class Events(NamedTuple):
    """The events of a batch of texts as a ragged array, plus the output columns for each text."""

    values: np.ndarray
    bounds: np.ndarray
    columns: Columns


class _BroadcastWeights:
    """Weights broadcast as collected. Each worker sorts them once on first use, which saves driver memory."""

    def __init__(self, rows: pa.Table, width: int):
        self._rows, self._width = rows, width

    @cached_property
    def table(self) -> SortedHashArray:
        weights = (
            self._rows["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(self._rows), self._width)
        )
        return SortedHashArray(self._rows["key"].to_numpy(), weights)


def count_events(
    docs: DataFrame, extract_events: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return each ``key`` that ``extract_events`` finds in the batches of ``docs``, with its count as ``uses``."""

    def count_by_key(events: np.ndarray) -> Columns:
        events.sort()
        offsets = run_offsets(events)
        return {"key": events[offsets[:-1]], "uses": np.diff(offsets)}

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer = np.empty(_EVENTS_PER_PARTIAL_COUNT, np.int64)
        filled = 0
        for batch in rebatch_by_size(batches):
            events = extract_events(batch)
            while len(events):
                if filled == len(buffer):
                    yield count_by_key(buffer)
                    filled = 0
                chunk, events = np.split(events, [len(buffer) - filled])
                buffer[filled : filled + len(chunk)] = chunk
                filled += len(chunk)
        yield count_by_key(buffer[:filled])

    return (
        map_batches(docs, count_partition, "key long, uses long")
        .groupBy("key")
        .agg(*exprs("sum(uses) AS uses"))
    )


def sum_weights(
    docs: DataFrame,
    extract_events: Callable[[pa.RecordBatch], Events],
    schema: str,
    model: DataFrame,
    width: int,
    get_keys: Callable[[np.ndarray], Sequence[np.ndarray]] = lambda events: [events],
    broadcast_numbers: int = BROADCAST_NUMBERS,
    block_bytes: int = BLOCK_BYTES,
    passes: int = 1,
) -> DataFrame:
    """Materialize one row per document with the ``schema`` columns from ``extract_events`` and ``sums``.

    ``model`` has one row per ``key``, with its training count (``uses``) and ``weights`` of length ``width``.
    ``sums`` totals the weights of every key that ``get_keys`` returns for the text's events, ignoring unknown keys.
    If a join is needed, texts are hashed into ``passes`` buckets so only one bucket's missed keys are stored at a time.
    """
    min_uses, is_full_model = find_broadcast_threshold(
        model, broadcast_numbers // (1 + width)
    )
    frequent_weights = (
        model.filter(f"uses >= {min_uses}").select("key", "weights").toArrow()
    )
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        _BroadcastWeights(frequent_weights, width)
    )

    def score_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, block_bytes):
            yield _sum_block(
                extract_events(batch),
                get_keys,
                broadcast_weights.value.table,
                is_full_model,
            )

    def score_docs(df: DataFrame) -> DataFrame:
        return map_batches(
            df, score_partition, f"{schema}, sums array<double>, missed array<long>"
        )

    if is_full_model:
        return materialize(score_docs(docs).drop("missed"))
    buckets = (
        [docs.filter(f"pmod(xxhash64(text), {passes}) = {n}") for n in range(passes)]
        if passes > 1
        else [docs]
    )
    return union_all(
        [
            _add_rare_weights(score_docs(df), model.filter(f"uses < {min_uses}"), width)
            for df in buckets
        ]
    )


def _add_rare_weights(
    scored: DataFrame, rare_weights: DataFrame, width: int
) -> DataFrame:
    """Add the weights of each row's ``missed`` keys to its ``sums`` and materialize the result."""
    with scratch_tables() as store:
        scored = store(scored.withColumn("row_id", F.monotonically_increasing_id()))
        rare_sums = (
            scored.selectExpr("row_id", "explode(missed) AS key")
            .join(rare_weights, "key")
            .groupBy("row_id")
            .agg(
                *exprs(
                    f"array({comma_separated(f'sum(weights[{column}])' for column in range(width))}) AS rest"
                )
            )
        )
        total_sums = F.expr(
            "coalesce(zip_with(sums, rest, (common, rare) -> common + rare), sums)"
        )
        merged = scored.join(rare_sums, "row_id", "left").withColumn("sums", total_sums)
        return materialize(merged.drop("row_id", "missed", "rest"))


def find_broadcast_threshold(model: DataFrame, max_keys: int) -> tuple[int, bool]:
    """Return a ``uses`` threshold that at most ``max_keys`` keys meet, and whether every key meets it."""
    histogram = model.groupBy(*exprs("length(bin(uses)) AS bits")).count().collect()
    for bits, num_keys in sorted(histogram, reverse=True):
        max_keys -= num_keys
        if max_keys < 0:
            return 1 << bits, False
    return 0, True


def _sum_block(
    events: Events, get_keys: Callable, table: SortedHashArray, is_full_model: bool
) -> Columns:
    """Sum the weights in ``table`` for each text and list the missing keys. Each distinct event is looked up once."""
    encoded = pa.array(events.values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    key_arrays = get_keys(encoded.dictionary.to_numpy())
    weights, found_masks = 0.0, []
    for keys in key_arrays:
        key_weights, is_found = table.look_up(keys)
        weights += key_weights
        found_masks.append(is_found)
    sums = np.stack(
        [
            row_sums(column.take(codes), events.bounds, float)
            for column in weights.T.copy()
        ],
        axis=1,
    )
    missed = [None] * len(sums)
    if not is_full_model:
        is_missing = ~np.stack(found_masks, axis=1)
        missing_keys = np.stack(key_arrays, axis=1)[is_missing]
        miss_counts = is_missing.sum(axis=1)
        positions = np.flatnonzero(miss_counts.astype(bool).take(codes))
        starts = lengths_to_offsets(miss_counts)[codes[positions]]
        lengths = miss_counts[codes[positions]]
        offsets = lengths_to_offsets(lengths)[np.searchsorted(positions, events.bounds)]
        missed = to_list_array(missing_keys[concat_ranges(starts, lengths)], offsets)
    return {**events.columns, "sums": sums.tolist(), "missed": missed}
