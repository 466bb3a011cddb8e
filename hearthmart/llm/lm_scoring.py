"""Document log probabilities under a gated recurrent (GRU) language model and a unigram baseline.

Tokens are words, with A-Z lowercased, plus one end token per document. The network's vocabulary has a symbol
for each of the most frequent words, counted over deduplicated texts, and frequency classes for the rest: one per
word shape and log2 bucket of the full count. A symbol's probability is split among its words by exact count.

Training runs for one epoch. Documents are hash-partitioned into shards; each task trains a replica of the
network on one shard, and Spark averages the replicas. The first round has one shard and each later round
has several times more, so the number of rounds is logarithmic in the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs, union_all
from hearthmart.llm.arrays import SortedHashArray, row_sums
from hearthmart.llm.events import (
    BROADCAST_NUMBERS,
    Events,
    count_events,
    find_broadcast_threshold,
    sum_weights,
)
from hearthmart.llm.gru import Architecture, Network
from hearthmart.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_size,
    broadcast_if_few_rows,
    map_batches,
    scratch_tables,
    get_utf8_texts,
)
from hearthmart.llm.words import END, SHAPES, Words
from hearthmart.sources.storage import materialize, staged

# Pseudocount added to every token, and to one extra entry that represents unseen tokens.
SMOOTHING = 0.1

# Weights are quantized to this step before averaging, so the result doesn't depend on summation order.
_WEIGHT_STEP = 2.0**-20

# The longest text in a batch determines its number of sequential steps, so scoring uses large batches.
_SCORING_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Backpropagation is truncated to ``window`` tokens. The shard count is multiplied by ``growth`` each round."""

    architecture: Architecture = Architecture()
    window: int = 16
    learning_rate: float = 0.02
    shard_tokens: int = 1_000_000
    growth: int = 6
    seed: int = 0


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token hashes, with the word shape in the low bits, and the per-text offsets."""
    words = Words(get_utf8_texts(batch), lower=True)
    return words.with_ends(words.hashes.view(np.int64) & -SHAPES | words.shapes)


def _count_tokens(docs: DataFrame) -> DataFrame:
    return count_events(docs.select("text"), lambda batch: _tokens(batch)[0])


def _validate_vocab_size(architecture: Architecture) -> None:
    if not SHAPES <= architecture.symbols <= 1 << 16:
        raise ValueError(
            f"The network needs {SHAPES} to 65536 symbols, not {architecture.symbols}"
        )


class SymbolTable:
    """The network's symbols in descending frequency order, which also determines their output classes.

    ``common_words`` get their own symbols, ``bucketed_words`` share one per frequency class, and all other words
    share one per shape. ``architecture`` is the given one, expanded so that frequency classes displace no words.
    ``mass`` is the total smoothed count of the tokens mapped to each symbol.
    """

    def __init__(
        self,
        common_words: pa.Table,
        bucketed_words: pa.Table,
        shape_mass: np.ndarray,
        architecture: Architecture,
    ):
        bucketed_words = bucketed_words.filter(
            ~np.isin(bucketed_words["key"].to_numpy(), common_words["key"].to_numpy())
        )
        words, counts = (
            np.append(common_words[name].to_numpy(), bucketed_words[name].to_numpy())
            for name in ("key", "uses")
        )
        buckets, bucket_ids = np.unique(
            (np.frexp(counts)[1] * SHAPES + words % SHAPES)[len(common_words) :],
            return_inverse=True,
        )
        extra_classes = math.ceil(len(buckets) / architecture.class_size)
        self.architecture = architecture._replace(
            classes=architecture.classes + extra_classes
        )
        _validate_vocab_size(self.architecture)
        slots = np.append(np.arange(len(common_words)), len(common_words) + bucket_ids)
        word_mass = counts + SMOOTHING
        mass = np.full(self.architecture.symbols, SMOOTHING)
        mass[:SHAPES] += np.maximum(
            shape_mass - np.bincount(words % SHAPES, word_mass, SHAPES), 0
        )
        mass[END] = max(shape_mass[END], SMOOTHING)
        mass[SHAPES : SHAPES + len(common_words) + len(buckets)] = np.bincount(
            slots, word_mass
        )
        order = np.argsort(-mass, kind="stable")
        symbol_ids = np.argsort(order).astype(np.uint16)
        self._of_shape = symbol_ids[:SHAPES]
        self._of_word = SortedHashArray(words, symbol_ids[SHAPES + slots])
        self.mass = mass[order]
        self.end = int(symbol_ids[END])

    def of(self, tokens: np.ndarray) -> np.ndarray:
        symbols, in_vocab = self._of_word.look_up(tokens)
        return np.where(in_vocab, symbols, self._of_shape.take(tokens & SHAPES - 1))


@dataclass(frozen=True)
class LanguageModel:
    """A network with its materialized training token ``counts``, total ``tokens`` and ``distinct`` token count."""

    network: Network
    symbols: SymbolTable
    counts: DataFrame
    tokens: int
    distinct: int


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the full ``text``, treating null as empty. Duplicates count each time, except in vocabulary selection.

    The result doesn't depend on how ``docs`` is partitioned. Empty input leaves the network untrained.
    """
    _validate_vocab_size(config.architecture)
    counts = materialize(_count_tokens(docs))
    shape_stats = (
        counts.groupBy(F.expr(f"key & {SHAPES - 1}"))
        .agg(*exprs("sum(uses)", "count(*)"))
        .collect()
    )
    shapes, token_counts, distinct_counts = (
        np.array(shape_stats, np.int64).reshape(-1, 3).T
    )
    common_words = _common_words(docs, counts, config.architecture.symbols - SHAPES)
    shape_mass = np.bincount(shapes, token_counts + SMOOTHING * distinct_counts, SHAPES)
    symbols = SymbolTable(
        common_words, _classed_words(counts), shape_mass, config.architecture
    )
    network = _train(
        docs, symbols, math.ceil(token_counts.sum() / config.shard_tokens), config
    )
    return LanguageModel(
        network, symbols, counts, int(token_counts.sum()), int(distinct_counts.sum())
    )


def _common_words(docs: DataFrame, counts: DataFrame, max_words: int) -> pa.Table:
    """Return ``key`` and total ``uses`` of the top words across distinct texts. Only duplicated texts are recounted."""
    hashed = docs.selectExpr("xxhash64(text) AS content", "text")
    with scratch_tables() as store:
        duplicate_hashes = store(
            hashed.groupBy("content").count().filter("count > 1").select("content")
        )
        duplicates = store(
            hashed.join(
                broadcast_if_few_rows(duplicate_hashes), "content", "left_semi"
            ).select("text")
        )
        partial_counts = [
            counts.selectExpr("key", "uses", "uses AS votes"),
            _count_tokens(duplicates).selectExpr("key", "0L AS uses", "-uses AS votes"),
            _count_tokens(duplicates.distinct()).selectExpr(
                "key", "0L AS uses", "uses AS votes"
            ),
        ]
        words = (
            union_all(partial_counts)
            .groupBy("key")
            .agg(*exprs("sum(uses) AS uses", "sum(votes) AS votes"))
        )
        return (
            words.filter(f"key <> {END} AND votes > 1")
            .orderBy(F.desc("votes"), "key")
            .limit(max_words)
            .toArrow()
        )


def _classed_words(counts: DataFrame) -> pa.Table:
    """Return the counts of words above the lowest frequency class, which is encoded by shape and needs no lookup.

    That class covers words seen at most once, plus as many log2 buckets as needed to keep the result broadcastable.
    """
    min_count, _ = find_broadcast_threshold(counts, BROADCAST_NUMBERS // 2)
    return counts.filter(f"key <> {END} AND uses >= {max(min_count, 2)}").toArrow()


def _train(
    docs: DataFrame, symbols: SymbolTable, num_shards: int, config: TrainingConfig
) -> Network:
    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches):
            tokens, offsets = _tokens(batch)
            symbol_ids = symbols.of(tokens)
            yield {
                "draw": batch["draw"],
                "symbols": [
                    symbol_ids[start:stop].tobytes()
                    for start, stop in pairwise(offsets)
                ],
            }

    network = Network.untrained(
        symbols.architecture, symbols.end, symbols.mass, config.seed
    )
    hashed = docs.selectExpr(f"xxhash64(doc_id, text, {config.seed}) AS draw", "text")
    encoded = map_batches(hashed, encode, "draw long, symbols binary")
    sharded = encoded.selectExpr(f"int(pmod(draw, {num_shards})) AS shard", "*")
    with staged(sharded.sortWithinPartitions("shard")) as staged_shards:
        first_shard, round_size = 0, 1
        while first_shard < num_shards:
            # Merge a remainder smaller than this round into it, so the final average covers the most shards.
            round_size = (
                num_shards - first_shard
                if num_shards - first_shard < 2 * round_size
                else round_size
            )
            round_shards = staged_shards.filter(
                f"shard BETWEEN {first_shard} AND {first_shard + round_size - 1}"
            )
            network = _train_wave(
                round_shards.repartitionById(round_size, F.col("shard") - first_shard),
                network,
                config,
            )
            first_shard, round_size = (
                first_shard + round_size,
                round_size * config.growth,
            )
    return network


def _train_wave(shards: DataFrame, network: Network, config: TrainingConfig) -> Network:
    """Run one training round: train a replica of ``network`` on each partition and average the weights."""

    def train_partition(batches: Batches) -> Iterator[Columns]:
        symbol_bytes = b"".join(
            encoded_doc
            for batch in batches
            for encoded_doc in batch["symbols"].to_pylist()
        )
        if symbol_bytes:
            replica = network.trained(
                np.frombuffer(symbol_bytes, np.uint16),
                config.window,
                config.learning_rate,
            )
            yield {
                "place": np.arange(len(replica.weights)),
                "steps": np.rint(replica.weights / _WEIGHT_STEP).astype(int),
            }

    replica_weights = map_batches(
        shards.sortWithinPartitions("draw").select("symbols"),
        train_partition,
        "place long, steps long",
    )
    means = (
        replica_weights.groupBy("place")
        .agg(*exprs("sum(steps) / count(*) AS steps"))
        .toArrow()
    )
    weights = network.weights.copy()
    weights[means["place"].to_numpy()] = means["steps"].to_numpy() * _WEIGHT_STEP
    return Network(network.architecture, network.end, weights)


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_numbers: int = BROADCAST_NUMBERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the full text: ``base_score`` under the smoothed unigram model and
    ``score`` under the recurrent model. ``n_known`` counts the tokens seen in training. A null or empty text
    has only the end token. Only ``doc_id`` and ``text`` are read, and the id is only passed through.
    """

    def extract_events(batch: pa.RecordBatch) -> Events:
        tokens, offsets = _tokens(batch)
        symbol_ids = symbols.of(tokens)
        log_masses = row_sums(np.log10(symbols.mass).take(symbol_ids), offsets, float)
        log_prob_per_mass = (
            network.log_likelihoods(symbol_ids, offsets) / math.log(10) - log_masses
        )
        return Events(
            tokens,
            offsets,
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "per_mass": log_prob_per_mass,
            },
        )

    network, symbols = model.network, model.symbols
    weights = model.counts.selectExpr(
        "key", "uses", f"array(log10(1 + uses / {SMOOTHING}D), 1D) AS weights"
    )
    scored = sum_weights(
        docs.select(F.col("doc_id").cast("long"), "text"),
        extract_events,
        "doc_id long, n_tokens long, per_mass double",
        weights,
        width=2,
        broadcast_numbers=broadcast_numbers,
        block_bytes=_SCORING_BLOCK_BYTES,
    )
    log_counts = f"sums[0] + n_tokens * log10({SMOOTHING}D)"
    return scored.selectExpr(
        "doc_id",
        "n_tokens",
        "bigint(sums[1]) AS n_known",
        f"{model.tokens}L AS train_tokens",
        f"{log_counts} - n_tokens * log10({model.tokens + SMOOTHING * (model.distinct + 1)}D) AS base_score",
        f"{log_counts} + per_mass AS score",
    )
