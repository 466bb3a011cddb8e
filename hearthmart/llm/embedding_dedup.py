"""Near-duplicate vector detection: candidates come from spill tree leaves and are verified by exact cosine similarity.

Identical vectors are first deduplicated to one point. A leaf too large for one task, such as a dense cluster of
near-duplicates, is compared in tiles. Tasks emit counts and one link per point instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs
from hearthmart.llm.arrays import to_list_array, to_matrix
from hearthmart.llm.groups import label_components, with_components
from hearthmart.llm.spill_trees import SpillForest
from hearthmart.llm.tasks import (
    Batches,
    Columns,
    Store,
    broadcast_if_few_rows,
    map_batches,
    map_groups,
    scratch_tables,
)
from hearthmart.operators.sizing import broadcast_if_small
from hearthmart.sources.storage import materialize

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false)) AND exists(embedding, x -> x <> 0)"""
_FINGERPRINT_COLUMNS = ("digest", "check")
_NUMBERS_PER_BLOCK = 250_000

# Strip width starts at the target leaf size. Beyond _FEW_STRIPS strips it grows, up to _MAX_STRIP_WIDTH times that.
_FEW_STRIPS = 8
_MAX_STRIP_WIDTH = 4


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = to_matrix(embeddings).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _blocks_by_length(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            group, block_size = batch.filter(lengths == length), max(
                1, _NUMBERS_PER_BLOCK // length
            )
            yield from (
                group[start : start + block_size]
                for start in range(0, len(group), block_size)
            )


def _compute_space_stats(points_df: DataFrame) -> DataFrame:
    """Compute the point count (``population``) and unit vector centroid (``centre``) of each ``space``."""

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        for block in _blocks_by_length(batches):
            vectors = _unit_vectors(block["embedding"])
            spaces, space_indices, counts = np.unique(
                block["space"].to_numpy(), return_inverse=True, return_counts=True
            )
            sums = np.zeros((len(spaces), vectors.shape[1]))
            np.add.at(sums, space_indices, vectors)
            yield {"space": spaces, "count": counts, "sums": sums.tolist()}

    return (
        map_batches(
            points_df.select("space", "embedding"),
            compute_partial_sums,
            "space long, count long, sums array<double>",
        )
        .selectExpr("space", "count", "posexplode(sums) AS (axis, total)")
        .groupBy("space", "axis")
        .agg(
            *exprs(
                "sum(count) AS population", "round(sum(total) / sum(count), 6) AS mean"
            )
        )
        .groupBy("space", "population")
        .agg(*exprs("sort_array(collect_list(struct(axis, mean))).mean AS centre"))
    )


def _assign_leaves(
    points_df: DataFrame, threshold: float, forest: SpillForest
) -> DataFrame:
    """Route the points through the forest and return them with their assigned ``leaves``."""

    def route_to_leaves(batches: Batches) -> Iterator[Columns]:
        for block in _blocks_by_length(batches):
            centroids = to_matrix(block["centre"])
            spaces = block["space"].to_numpy()
            spreads = np.sqrt(np.maximum(1 - (centroids**2).sum(axis=1), 0))
            _, first_indices, space_indices = np.unique(
                spaces, return_index=True, return_inverse=True
            )
            plans = np.array(
                [
                    forest.plan(block["population"][i].as_py(), spreads[i], threshold)
                    for i in first_indices
                ]
            )
            leaves = forest.leaves(
                _unit_vectors(block["embedding"]) - centroids,
                spreads,
                spaces,
                plans[space_indices],
            )
            yield {name: block[name] for name in passthrough_columns} | {
                "leaves": to_list_array(*leaves)
            }

    passthrough_columns = dict(
        points_df.select("point", "vec_id", "copies", "embedding").dtypes
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in passthrough_columns.items())
    return map_batches(points_df, route_to_leaves, f"{schema}, leaves array<long>")


def _plan_large_leaf_splits(assignments_df: DataFrame, leaf_size: int) -> DataFrame:
    """Plan how to split each oversized leaf into ``strips``.

    Points that share an earlier ``first_leaf`` are already compared there. The largest such group (``crowd``) gets
    the strips from ``open_strips`` onward, so a dense cluster is self-joined in one tree instead of every tree.
    """
    largest_group = "max(if(first_leaf = leaf, NULL, struct(count, first_leaf)))"
    strip_width = f"least(greatest(points DIV {_FEW_STRIPS}, {leaf_size}), {_MAX_STRIP_WIDTH * leaf_size})"
    return (
        assignments_df.groupBy("leaf", "first_leaf")
        .count()
        .groupBy("leaf")
        .agg(
            *exprs(
                "sum(count) AS points",
                f"{largest_group}.first_leaf AS crowd",
                f"coalesce({largest_group}.count, 0) AS crowded",
            )
        )
        .filter(f"points >= {2 * leaf_size}")
        .selectExpr(
            "*", f"int(ceil((points - crowded) / {strip_width})) AS open_strips"
        )
        .selectExpr(
            "leaf",
            "crowd",
            "open_strips",
            f"open_strips + int(ceil(crowded / {strip_width})) AS strips",
        )
    )


def _assign_tiles(routed_df: DataFrame, leaf_size: int, store: Store) -> DataFrame:
    """Emit each point once per ``tile``: a whole leaf or, in a split leaf, an open strip paired with itself or another."""
    assignments_df = routed_df.withColumn(
        "first_leaf", F.array_min("leaves")
    ).withColumn("leaf", F.explode("leaves"))
    strip_expr = """if(first_leaf = crowd, open_strips + pmod(hash(point), strips - open_strips),
                  pmod(hash(point), open_strips)) AS strip"""
    other_strips_expr = (
        "explode(sequence(0, if(first_leaf = crowd, open_strips, strips) - 1)) AS other"
    )
    return (
        assignments_df.join(
            broadcast_if_few_rows(
                store(_plan_large_leaf_splits(assignments_df, leaf_size))
            ),
            "leaf",
            "left",
        )
        .fillna({"strips": 1, "open_strips": 1})
        .filter("open_strips > 0")
        .selectExpr("*", strip_expr, other_strips_expr)
        .withColumn(
            "tile",
            F.expr("xxhash64(leaf, least(strip, other), greatest(strip, other))"),
        )
    )


def _shares_earlier_leaf(leaves: pa.ListArray, current_leaf: int) -> np.ndarray:
    """Return a mask of the point pairs that also share a lower-numbered leaf, where their link is counted instead."""
    leaf_ids = leaves.flatten().to_numpy()
    point_indices = leaves.value_parent_indices().to_numpy()
    earlier_leaves, leaf_indices = np.unique(
        leaf_ids[leaf_ids < current_leaf], return_inverse=True
    )
    membership = np.zeros((len(leaves), len(earlier_leaves)), np.float32)
    membership[point_indices[leaf_ids < current_leaf], leaf_indices] = 1
    return membership @ membership.T > 0


def _find_tile_links(tile: pa.RecordBatch, threshold: float) -> list[tuple]:
    """Return each linked point with its id, the minimum id in its component and its link count, within this tile."""
    vectors = _unit_vectors(tile["embedding"])
    strips = tile["strip"].to_numpy()
    adjacency = np.triu(vectors @ vectors.T >= threshold, 1)
    if strips[0] != tile["other"][0].as_py():
        adjacency &= strips[:, None] != strips
    adjacency |= adjacency.T
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    if not len(linked_indices):
        return []
    linked_indices = linked_indices[
        np.argsort(tile["vec_id"].to_numpy()[linked_indices])
    ]
    tile = tile.take(linked_indices)
    adjacency = adjacency[
        np.ix_(linked_indices, linked_indices)
    ] & ~_shares_earlier_leaf(tile["leaves"], tile["leaf"][0].as_py())
    ids = tile["vec_id"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    root_ids = ids[label_components(len(ids), *np.nonzero(adjacency))]
    return [
        row
        for row in zip(
            tile["point"].to_pylist(),
            ids.tolist(),
            root_ids.tolist(),
            link_counts.tolist(),
        )
        if row[-1]
    ]


def near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.93, forest: SpillForest = SpillForest()
) -> DataFrame:
    """Map each ``vec_id``, ``embedding``, ``label`` row to ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if they share a leaf and their double-precision cosine
    similarity is at least ``threshold``. ``component_id`` is the connected component's minimum id; that vector is kept.

    Null or zero vectors, vectors with a null or non-finite element, and rows without a label or id have no links
    and are kept. Duplicate rows link to each other and share a component. Other columns are not read.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "label"
    ).selectExpr(
        "*",
        f"if({_IS_VALID_VECTOR}, xxhash64(label, embedding), NULL) AS digest",
        "hash(embedding, label) AS check",
    )
    space_expr = "first(xxhash64(label, size(embedding))) AS space"
    points_df = df.filter("digest IS NOT NULL").groupBy(*_FINGERPRINT_COLUMNS)
    points_df = points_df.agg(
        *exprs(
            "min(vec_id) AS vec_id",
            "count(*) AS copies",
            "first(embedding) AS embedding",
            space_expr,
        )
    )
    with scratch_tables() as store:
        points_df = store(
            points_df.withColumn("point", F.monotonically_increasing_id())
        )
        routed_df = store(
            _assign_leaves(
                points_df.join(
                    broadcast_if_small(store(_compute_space_stats(points_df))), "space"
                ),
                threshold,
                forest,
            )
        )
        tiles_df = _assign_tiles(routed_df, forest.leaf_size, store)
        schema = "point long, a long, b long, links long"
        tile_links_df = store(
            map_groups(
                tiles_df, "tile", lambda tile: _find_tile_links(tile, threshold), schema
            )
        )

        counts_df = points_df.join(
            tile_links_df.groupBy("point").agg(*exprs("sum(links) AS links")),
            "point",
            "left",
        )
        counts_df = counts_df.selectExpr(
            *_FINGERPRINT_COLUMNS,
            "vec_id AS original",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        df = df.select("vec_id", *_FINGERPRINT_COLUMNS).join(
            counts_df.filter("n_links > 0"), list(_FINGERPRINT_COLUMNS), "left"
        )
        df = materialize(
            df.selectExpr("vec_id", "original", "coalesce(n_links, 0) AS n_links")
        )
        links_df = tile_links_df.select("a", "b").union(df.select("vec_id", "original"))
        components_df = with_components(df.drop("original"), "vec_id", links_df)
    return components_df.withColumn("kept", F.expr("vec_id <=> component_id"))
