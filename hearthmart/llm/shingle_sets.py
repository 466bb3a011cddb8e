"""Prepare shingle sets for a similarity join: deduplicate, prefilter, and sort tokens in a global order.

A shingle that occurs in only one set can't contribute to any intersection. Most documents have enough of these
to be pruned before their sets are materialized, and the remaining ones need only their shared shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs
from hearthmart.llm.arrays import to_list_array, mix64, row_sums, run_offsets
from hearthmart.llm.tasks import (
    Batches,
    Columns,
    Store,
    rebatch_by_size,
    broadcast_if_few_rows,
    map_batches,
    scratch_tables,
    get_utf8_texts,
)
from hearthmart.llm.words import Words
from hearthmart.operators.joins import skew_join
from hearthmart.operators.sizing import get_task_count

# A token stores the shingle hash in this many low bits, and the bit length of its frequency in the high bits.
HASH_BITS = 57

_SHINGLES_PER_SHARD = 1_000_000
_SCREEN_BLOCK_BYTES = 4 << 20
_SHARD_SCHEMA = "shard int, keys array<long>, values array<long>"


def _compute_shingles(
    batch: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes, their row offsets, and the hash sum of each text."""
    shingles, offsets = Words(get_utf8_texts(batch), lower=True).shingle_sets(
        shingle_size
    )
    shingles = shingles.view(np.int64)
    return shingles, offsets, row_sums(shingles, offsets)


def fingerprint_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``doc_id`` with its set ``size`` and a fingerprint of two hash sums, ``digest`` and ``check``."""

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches):
            shingles, offsets, digests = _compute_shingles(batch, shingle_size)
            checksums = row_sums(mix64(shingles).view(np.int64), offsets)
            yield {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "digest": digests,
                "check": checksums,
            }

    return map_batches(
        docs, fingerprint_batches, "doc_id long, size long, digest long, check long"
    )


def _deduplicate_shingles(
    shingles: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct shingles in input order, each with its set's digest, or 0 if it occurs in multiple sets."""
    order = np.argsort(shingles)
    run_starts = run_offsets(shingles[order])[:-1]
    digests_by_shingle = digests[order]
    is_shared = np.minimum.reduceat(
        digests_by_shingle, run_starts
    ) != np.maximum.reduceat(digests_by_shingle, run_starts)
    digests = digests.copy()
    digests[order[run_starts[is_shared]]] = 0
    unique_indices = np.sort(order[run_starts])
    return shingles[unique_indices], digests[unique_indices]


def _group_by_shard(keys: np.ndarray, values: np.ndarray, num_shards: int) -> Columns:
    """Partition by key and return one row per non-empty shard, with its keys and values as list columns."""
    shard_ids = (keys % num_shards).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    list_columns = {
        "keys": to_list_array(keys[order], offsets),
        "values": to_list_array(values[order], offsets),
    }
    return {"shard": shard_ids[order[offsets[:-1]]].astype(np.int32), **list_columns}


def _map_shards(
    sharded_df: DataFrame, num_shards: int, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Repartition by shard and apply ``func`` to each shard's concatenated keys and values."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        if chunks := [
            [batch[name].flatten().to_numpy() for name in ("keys", "values")]
            for batch in batches
        ]:
            yield func(*map(np.concatenate, zip(*chunks)))

    return map_batches(
        sharded_df.repartitionById(num_shards, "shard"), process_partition, schema
    )


def _count_exclusive_shingles(
    docs: DataFrame, shingle_size: int, sample_fraction: Fraction, total_shingles: int
) -> DataFrame:
    """Count the shingles exclusive to each ``digest`` within ``sample_fraction`` of the hash range.

    The result, ``own``, is a lower bound on the full count. Shingles are deduplicated per batch before the
    shuffle, so frequent ones don't skew their shard. Each shard emits one partial count per digest, so there
    are never more partial counts than shingles.
    """
    num_shards = max(
        get_task_count(docs.sparkSession),
        math.ceil(total_shingles * sample_fraction / _SHINGLES_PER_SHARD),
    )
    max_hash = int(sample_fraction * (2**64 - 1))

    def sample_and_shard(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, _SCREEN_BLOCK_BYTES):
            shingles, offsets, digests = _compute_shingles(batch, shingle_size)
            is_sampled = shingles.view(np.uint64) <= max_hash
            yield _group_by_shard(
                *_deduplicate_shingles(
                    shingles[is_sampled],
                    np.repeat(digests, np.diff(offsets))[is_sampled],
                ),
                num_shards,
            )

    def count_exclusive(shingles: np.ndarray, digests: np.ndarray) -> Columns:
        digests = _deduplicate_shingles(shingles, digests)[1]
        return _group_by_shard(
            *np.unique(digests[digests != 0], return_counts=True), num_shards
        )

    def merge_counts(digests: np.ndarray, counts: np.ndarray) -> Columns:
        unique_digests, inverse = np.unique(digests, return_inverse=True)
        return {
            "digest": unique_digests,
            "own": np.bincount(inverse, counts).astype(np.int64),
        }

    partial_counts = _map_shards(
        map_batches(docs.select("text"), sample_and_shard, _SHARD_SCHEMA),
        num_shards,
        count_exclusive,
        _SHARD_SCHEMA,
    )
    return _map_shards(
        partial_counts, num_shards, merge_counts, "digest long, own long"
    )


def build_candidate_sets(
    docs: DataFrame,
    distinct_sets: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    store_result: Store,
) -> DataFrame:
    """Return the sets that have enough shared shingles to reach the similarity ``threshold``.

    ``distinct_sets`` has the ``digest``, ``size`` and a representative ``doc_id`` of each set. The result also has
    a ``set_id`` and ``tokens``, the set's shared shingles in the global order, with rarer ones first.
    """

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches):
            shingles, offsets, digests = _compute_shingles(batch, shingle_size)
            yield {
                "doc_id": batch["doc_id"],
                "digest": digests,
                "shingles": to_list_array(shingles, offsets),
            }

    def min_overlap_predicate(shared_count_expr: str) -> str:
        return f"({shared_count_expr}) * {threshold.denominator}L >= size * {threshold.numerator}L"

    # Sampling three times the allowed dissimilarity prunes sets in which a third or more of the shingles are exclusive.
    sample_fraction = min(3 * (1 - threshold), 1)
    total_shingles = distinct_sets.selectExpr("coalesce(sum(size), 0)").first()[0]
    sets_with_counts = distinct_sets.join(
        _count_exclusive_shingles(docs, shingle_size, sample_fraction, total_shingles),
        "digest",
        "left",
    )
    with scratch_tables() as store:
        candidate_ids = store(
            sets_with_counts.filter(
                min_overlap_predicate("size - coalesce(own, 0)")
            ).select("doc_id")
        )
        candidate_docs = docs.join(
            broadcast_if_few_rows(candidate_ids), "doc_id", "left_semi"
        )
        sets = map_batches(
            candidate_docs,
            shingle_batches,
            "doc_id long, digest long, shingles array<long>",
        )
        sets = store(
            sets.selectExpr(
                "monotonically_increasing_id() AS set_id",
                "bigint(size(shingles)) AS size",
                "*",
            )
        )
        postings = sets.selectExpr("set_id", "explode(shingles) AS shingle")
        frequency_buckets = (
            postings.groupBy("shingle")
            .agg(*exprs("length(bin(count(*))) AS level"))
            .filter("level > 1")
        )
        token_expr = f"shiftleft(bigint(level), {HASH_BITS}) | (shingle & {(1 << HASH_BITS) - 1})"
        shared_postings = skew_join(postings, frequency_buckets, ["shingle"])
        tokens = shared_postings.groupBy("set_id").agg(
            *exprs(f"collect_list({token_expr}) AS tokens")
        )
        tokenized_sets = (
            sets.drop("shingles")
            .join(tokens, "set_id")
            .withColumn("tokens", F.sort_array("tokens"))
        )
        return store_result(
            tokenized_sets.filter(min_overlap_predicate("size(tokens)"))
        )
