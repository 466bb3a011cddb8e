"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using a prefix-tree similarity join.

The prefix tree of all ordered sets is partitioned into cells of bounded size. Sets are assigned to cells by
their minimum hash, which near-duplicates usually share. The join then runs in two passes:

1. Intra-cell: probe each cell's tree with its own sets and with one anchor shared by all cells of that hash.
   This connects even a very large cluster of near-duplicates in work linear in its size.
2. Cross-cell: two similar sets must share a prefix token, so each set uses prefix filtering to probe the other
   cells that could contain a match, skipping candidates it is already known to be connected to.

No edge that could change a cluster is missed. Shingles are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs, union_all
from hearthmart.llm.groups import label_components, with_components
from hearthmart.llm.prefix_tree import PrefixTree
from hearthmart.llm.shingle_sets import (
    HASH_BITS,
    build_candidate_sets,
    fingerprint_shingle_sets,
)
from hearthmart.llm.tasks import (
    Store,
    broadcast_if_few_rows,
    map_groups,
    scratch_tables,
)
from hearthmart.operators.joins import skew_join
from hearthmart.sources.storage import materialize

SETS_PER_CELL = 48

# A set is an anchor candidate for this many of its smallest hashes, since its near-duplicates may lack the minimum.
_ANCHOR_HASHES = 6


class _JoinTables(NamedTuple):
    """Materialized tables for one join: row fingerprints, distinct sets, candidate sets and cell assignments."""

    threshold: Fraction
    profiles: DataFrame
    distinct: DataFrame
    sets: DataFrame
    cells: DataFrame
    store: Store


@contextmanager
def _prepare_join(
    docs: DataFrame, width: int, threshold: float, sets_per_cell: int
) -> Iterator[_JoinTables]:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie above 0 and not above 1"
        )
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    fingerprints = materialize(fingerprint_shingle_sets(docs, width))
    with scratch_tables() as store:
        by_fingerprint = fingerprints.filter("size > 0 AND doc_id IS NOT NULL").groupBy(
            "digest", "check", "size"
        )
        distinct_sets = store(
            by_fingerprint.agg(*exprs("min(doc_id) AS doc_id", "count(*) AS copies"))
        )
        sets = build_candidate_sets(docs, distinct_sets, width, exact_threshold, store)
        yield _JoinTables(
            exact_threshold,
            fingerprints,
            distinct_sets,
            sets,
            store(_assign_cells(sets, sets_per_cell)),
            store,
        )


def _assign_cells(sets: DataFrame, sets_per_cell: int) -> DataFrame:
    """Assign each set a ``cell`` and ``anchor``: the set with the cell's hash and lowest share of unique shingles."""
    hashes_sql = f"slice(sort_array(transform(tokens, token -> token & {(1 << HASH_BITS) - 1})), 1, {_ANCHOR_HASHES})"
    uniqueness_sql = "size / size(tokens) AS oddity"
    min_hashes = sets.selectExpr(
        "set_id", "doc_id", uniqueness_sql, f"posexplode({hashes_sql}) AS (rank, home)"
    )
    buckets = min_hashes.groupBy("home").agg(
        *exprs(
            f"ceil(count_if(rank = 0) / {sets_per_cell}) AS parts",
            "min_by(set_id, (oddity, doc_id)) AS anchor",
        )
    )
    assigned = skew_join(
        min_hashes.filter("rank = 0"), buckets.filter("parts > 0"), ["home"]
    )
    return assigned.selectExpr(
        "set_id",
        "doc_id",
        "anchor",
        "xxhash64(home, pmod(xxhash64(set_id), parts)) AS cell",
    )


def _extract_prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each prefix ``token`` with ``reach``, the maximum size of a match if it is the first shared token."""
    num = threshold.numerator
    denom = threshold.denominator
    slack_sql = f"int(size(tokens) - (size * {num} + {denom - 1}) DIV {denom})"
    prefixes = sets.selectExpr(
        "*",
        "bigint(size(tokens)) AS shared",
        f"posexplode(slice(tokens, 1, {slack_sql} + 1)) AS (place, token)",
    )
    max_match_size_sql = f"(shared - place) * {num + denom} DIV {num} - size AS reach"
    return prefixes.selectExpr("set_id", "size", "token", max_match_size_sql)


def _visits(prefixes: DataFrame) -> DataFrame:
    """Return the ``set_id``, ``label`` and target ``cell`` of each cross-cell probe required by a shared prefix token.

    Sets flagged ``leads`` for a token don't probe on it but are probed by all others. Among the rest, the set
    with the higher cell id does the probing.
    """
    target_cells = prefixes.groupBy(
        "token", *exprs("cell AS host", "leads AS host_leads")
    ).agg(
        *exprs(
            "min(size) AS host_size",
            "max(reach) AS host_reach",
            "min(label) AS least",
            "max(label) AS greatest",
        )
    )
    return (
        skew_join(prefixes.filter("NOT leads"), target_cells, ["token"])
        .filter(
            "if(host_leads, host <> cell, host < cell) AND host_size <= reach AND size <= host_reach"
        )
        .filter("label <> least OR label <> greatest")
        .selectExpr("set_id", "label", "host AS cell")
        .distinct()
    )


def _find_shared_tokens(prefixes: DataFrame) -> DataFrame:
    """Keep prefix tokens shared by multiple labels, flagging each token's most frequent label with ``leads``."""
    top_labels = (
        prefixes.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            *exprs(
                "max_by(label, (count, label)) AS leader",
                "count(*) > 1 AS is_contested",
            )
        )
    )
    return skew_join(prefixes, top_labels.filter("is_contested"), ["token"]).withColumn(
        "leads", F.expr("label = leader")
    )


def _collect_cell_sets(
    tables: _JoinTables, members: DataFrame, probes: DataFrame
) -> DataFrame:
    """Union each cell's members and probes, and join them to their shingle sets."""
    members = members.selectExpr("set_id", "label", "cell", "true AS is_member")
    return members.unionByName(probes.selectExpr("*", "false AS is_member")).join(
        tables.sets, "set_id"
    )


def _find_cell_links(
    cell: pa.RecordBatch, threshold: Fraction, among_members: bool
) -> np.ndarray:
    """Return probe-member matches, plus member-member ones if ``among_members``, as a (2, n) array of row indices."""
    sets = [tokens.values.to_numpy() for tokens in cell["tokens"]]
    sizes = cell["size"].to_pylist()
    is_member = cell["is_member"].to_pylist()
    member_rows = [row for row in range(len(cell)) if is_member[row]]
    tree = PrefixTree(
        [sets[row] for row in member_rows], [sizes[row] for row in member_rows]
    )
    edges = [
        (row, member_rows[match_idx])
        for row in range(len(cell))
        if among_members or not is_member[row]
        for match_idx in tree.similar(sets[row], sizes[row], threshold)
        if member_rows[match_idx] < row or not is_member[row]
    ]
    return np.array(edges, np.intp).reshape(-1, 2).T


def _connect_within_cells(
    cell_sets: DataFrame, threshold: Fraction, among_members: bool
) -> DataFrame:
    """Return at most one edge per ``cell`` and ``label``, to its local component's ``root`` (a probe, if any)."""

    def connect_cell(cell: pa.RecordBatch) -> list[tuple]:
        cell = cell.sort_by([("is_member", "ascending"), ("label", "ascending")])
        encoded_labels = cell["label"].dictionary_encode()
        edges = encoded_labels.indices.to_numpy()[
            _find_cell_links(cell, threshold, among_members)
        ]
        labels = encoded_labels.dictionary.to_pylist()
        cell_id = cell["cell"][0].as_py()
        roots = label_components(len(labels), *edges)
        return [
            (cell_id, labels[node], labels[root])
            for node, root in enumerate(roots)
            if node != root
        ]

    return map_groups(
        cell_sets, "cell", connect_cell, "cell long, label long, root long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sets_per_cell: int = SETS_PER_CELL,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A text's shingle set is its distinct sequences of ``width`` words, with A-Z lowercased; a shorter text is a
    single shingle. Two documents are linked if their sets' Jaccard similarity is at least ``threshold``.

    Texts that are null or have no words are never linked. Rows with a null id are never linked and get a null
    component. Rows with the same id share a component. Only ``doc_id`` and ``text`` are read.
    """
    with _prepare_join(docs, width, threshold, sets_per_cell) as tables:
        members = tables.cells.withColumn("label", F.col("doc_id"))
        anchors = members.selectExpr("anchor AS set_id", "cell").distinct()
        anchors = anchors.join(members.select("set_id", "label"), "set_id")
        local_edges = tables.store(
            _connect_within_cells(
                _collect_cell_sets(tables, members, anchors),
                tables.threshold,
                among_members=True,
            )
        )

        members = members.join(local_edges, ["cell", "label"], "left")
        members = tables.store(
            members.selectExpr("set_id", "cell", "coalesce(root, label) AS label")
        )
        prefixes = tables.store(
            _extract_prefix_tokens(tables.sets, tables.threshold).join(
                members, "set_id"
            )
        )
        probes = tables.store(_visits(tables.store(_find_shared_tokens(prefixes))))
        probed_members = members.join(probes.select("cell").distinct(), "cell")
        cross_cell_edges = _connect_within_cells(
            _collect_cell_sets(tables, probed_members, probes),
            tables.threshold,
            among_members=False,
        )

        canonical_docs = tables.distinct.filter("copies > 1").selectExpr(
            "digest", "check", "doc_id AS root"
        )
        duplicate_edges = tables.profiles.join(
            canonical_docs, ["digest", "check"]
        ).withColumnRenamed("doc_id", "label")
        edges = union_all(
            df.selectExpr("label AS a", "root AS b")
            for df in (duplicate_edges, local_edges, cross_cell_edges)
        )
        return with_components(
            tables.profiles.selectExpr("doc_id", "size AS n_shingles"), "doc_id", edges
        )


def count_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sets_per_cell: int = SETS_PER_CELL,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it links to in ``near_duplicate_groups``.

    Counting can't skip sets that are already connected, so the work is quadratic in the size of the largest
    cluster of distinct near-duplicates, although it is distributed over bounded cells.
    """

    def count_cell_links(cell: pa.RecordBatch) -> list[tuple]:
        edges = _find_cell_links(cell, exact_threshold, among_members=True)
        copies = cell["copies"].to_numpy()
        counts = np.bincount(
            edges.ravel(), copies[edges[::-1].ravel()], len(cell)
        ).astype(np.int64)
        return [
            (digest, count)
            for digest, count in zip(cell["digest"].to_pylist(), counts.tolist())
            if count
        ]

    with _prepare_join(docs, width, threshold, sets_per_cell) as tables:
        exact_threshold = tables.threshold
        sets = tables.sets.dropDuplicates(["digest"])
        tables = tables._replace(
            sets=tables.store(
                sets.join(tables.distinct.select("digest", "copies"), "digest")
            )
        )
        members = tables.cells.selectExpr(
            "set_id", "cell", "set_id AS label", "false AS leads"
        )
        cell_sets = _collect_cell_sets(
            tables,
            members,
            _visits(
                _extract_prefix_tokens(tables.sets, exact_threshold).join(
                    members, "set_id"
                )
            ),
        )
        counts = map_groups(
            cell_sets, "cell", count_cell_links, "digest long, n_links long"
        )
        counts = counts.unionByName(
            tables.distinct.selectExpr("digest", "copies - 1 AS n_links")
        )
        counts = materialize(
            counts.groupBy("digest").agg(*exprs("sum(n_links) AS n_links"))
        )
    doc_counts = tables.profiles.join(counts, "digest", "left")
    return doc_counts.selectExpr(
        "doc_id", "if(doc_id IS NULL, 0, coalesce(n_links, 0)) AS n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each of the ``near_duplicate_groups`` unchanged.

    Ties on id are broken by keeping one row with the greatest text. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, width, threshold).filter("doc_id IS NOT NULL")
    flagged_ids = groups.groupBy("doc_id").agg(
        *exprs("count(*) > 1 AS is_repeated", "max(component_id) < doc_id AS is_copy")
    )
    flagged_ids = materialize(flagged_ids.filter("is_repeated OR is_copy"))
    unique_docs = docs.join(
        broadcast_if_few_rows(flagged_ids),
        docs["doc_id"] == flagged_ids["doc_id"],
        "left_anti",
    )
    tied_ids = flagged_ids.filter("NOT is_copy")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = docs.join(
        broadcast_if_few_rows(tied_ids),
        docs["doc_id"] == flagged_ids["doc_id"],
        "left_semi",
    )
    deduplicated = tied_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("doc")
    )
    return unique_docs.union(deduplicated.select("doc.*"))
