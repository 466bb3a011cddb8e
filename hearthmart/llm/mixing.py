"""Resample sources to match target mixture weights.

A word budget is allocated to sources by weight. A source's sampling rate is its target divided by its size. Each
document is emitted floor(rate) times, plus once more if a hash of its id is below the rate's fractional part.
Texts are never shuffled unless the source table is itself too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs
from hearthmart.llm.tasks import scratch_tables
from hearthmart.llm.words import WORD_PATTERN
from hearthmart.operators.ordering import with_row_number
from hearthmart.operators.sizing import broadcast_if_small
from hearthmart.sources.storage import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping by source (unlisted sources get 0) or a sequence cycled over the sources in
    code point order, nulls last. The target size is ``budget`` times the corpus word count. Sampling rates are
    capped at ``max_rate``; the excess is redistributed to the other sources by weight, up to their own caps.

    A few long documents can push a small source far from its target, so each source tries ``draws``
    consecutive seeds, starting at ``seed``, and uses the one whose sample is closest to the target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    draws: int = 16

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_rate) < 0
            or self.draws < 1
        ):
            raise ValueError(
                "A recipe needs weights and a draw, and none of its numbers may be negative"
            )


def _count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _sample_copy_count(doc_id: Column, rate: Column, seed: Column) -> Column:
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(doc_id, seed.cast("long")), 11
    ) / float(1 << 53)
    return F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", _count_words(F.col("text")).alias("size"))


def _join_sources(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    sources = broadcast_if_small(sources).withColumnRenamed("source", "of_source")
    return doc_sizes.join(sources, F.expr("source <=> of_source")).drop("of_source")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit([*named_weights]), F.lit([*named_weights.values()])
        ).cast("map<string, double>")
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            weight_map[F.col("source")]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    weight = F.lit([*map(float, weights)])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return (
        with_row_number(sources, [F.asc_nulls_last("source")], "place")
        .withColumn("weight", weight)
        .drop("place")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` and ``rate`` by water-filling: raise words per unit weight until no more sources hit their cap."""
    cap = f"source_size * {float(config.max_rate)}D"
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = f"{cap} <= weight * {words_per_weight}D"
        total_size, num_capped, capped_size, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"count_if({is_capped})",
            f"sum(if({is_capped}, source_size, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (
            config.budget * total_size - config.max_rate * capped_size
        ) / uncapped_weight
        prev_num_capped = num_capped
    targets = sources.selectExpr(
        "*", f"least({cap}, weight * {words_per_weight}D) AS target"
    )
    return targets.selectExpr(
        "*", "coalesce(try_divide(target, source_size), 0D) AS rate"
    )


def _compute_sampling_rates(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    with scratch_tables() as store:
        sources = store(
            doc_sizes.groupBy("source").agg(*exprs("sum(size) AS source_size"))
        )
        targets = store(
            _with_targets(store(_with_weights(sources, config.weights)), config)
        )
        seed_errors = []
        for seed in map(F.lit, range(config.seed, config.seed + config.draws)):
            sampled_size = F.sum(
                F.col("size") * _sample_copy_count(F.col("doc_id"), F.col("rate"), seed)
            )
            seed_errors.append(
                F.struct(
                    F.abs(sampled_size - F.col("target")).alias("miss"),
                    seed.alias("seed"),
                )
            )
        best_seed = F.array_min(F.array(*seed_errors))["seed"].alias("seed")
        return materialize(
            _join_sources(doc_sizes, targets).groupBy(*targets.columns).agg(best_seed)
        )


def source_rates(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source_size`` (in words), ``weight``, ``target``, ``rate`` and sampling ``seed`` for each ``source``.

    Null is treated as its own source, a null text has zero words, and a source with no words has rate 0.
    """
    with scratch_tables() as store:
        return _compute_sampling_rates(store(_compute_doc_sizes(docs)), config)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_rates`` columns and number of ``copies`` to emit.

    The plan depends only on the rows, not on their order or partitioning. Rows with the same id, including
    null, share the same random draw.
    """
    doc_sizes = materialize(_compute_doc_sizes(docs))
    num_copies = _sample_copy_count(F.col("doc_id"), F.col("rate"), F.col("seed"))
    return _join_sources(
        doc_sizes, _compute_sampling_rates(doc_sizes, config)
    ).withColumn("copies", num_copies)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated the number of times given by ``plan_mix``."""
    rates = broadcast_if_small(source_rates(docs, config))
    num_copies = _sample_copy_count(
        F.col("doc.doc_id"), F.col("rate"), F.col("seed")
    ).cast("int")
    docs_with_rates = docs.select(F.struct("*").alias("doc")).join(
        rates, F.expr("doc.source <=> source")
    )
    return docs_with_rates.select(
        "doc", F.explode(F.array_repeat(F.lit(0), num_copies))
    ).select("doc.*")
