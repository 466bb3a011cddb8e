"""Prefix tree for Jaccard similarity search over a bounded number of ordered sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A tree node. ``edge`` is the token bitmask of the incoming edge, and all deeper tokens have rank >= ``end``.

    Within this subtree, ``smallest`` is the minimum set size and ``longest_rest`` is the maximum number of
    tokens a set has after the edge. ``members`` holds the indices of the sets that end at this node.
    """

    edge: int
    end: int
    smallest: int
    longest_rest: int
    members: list[int]
    children: list[Node]


class PrefixTree:
    """A compressed trie: sets with a common prefix share a path, and non-branching paths collapse into one edge.

    Tokens are ranked by their global order, and token sequences are stored as integer bitmasks over those ranks.
    ``sizes`` may also count tokens omitted from ``sets`` that are known to occur in no other set.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: Sequence[int]):
        self._tokens = np.unique(np.concatenate(sets))
        self._sizes = sizes
        masks = [self._mask(tokens) for tokens in sets]
        roots = []
        stack = [(roots, 0, list(range(len(sets))))]
        while stack:
            siblings, start, members = stack.pop()
            first_mask = masks[members[0]]
            diff_bits = reduce(or_, (first_mask ^ masks[member] for member in members))
            end = (
                (diff_bits & -diff_bits).bit_length() - 1
                if diff_bits
                else first_mask.bit_length()
            )
            suffixes, branches = [masks[member] >> end for member in members], {}
            for member, suffix in zip(members, suffixes):
                branches.setdefault((suffix & -suffix).bit_length(), []).append(member)
            edge = first_mask & (1 << end) - (1 << start)
            min_size = min(sizes[member] for member in members)
            node = Node(
                edge,
                end,
                min_size,
                max(map(int.bit_count, suffixes)),
                branches.pop(0, []),
                [],
            )
            siblings.append(node)
            stack += [(node.children, end, branch) for branch in branches.values()]
        (self._root,) = roots

    def _mask(self, tokens: np.ndarray) -> int:
        """Return the bitmask of ``tokens``, ignoring any that are not in the tree."""
        ranks = np.searchsorted(self._tokens, tokens)
        bits = np.zeros(len(self._tokens), bool)
        bits[ranks[self._tokens.take(ranks, mode="clip") == tokens]] = True
        return int.from_bytes(np.packbits(bits, bitorder="little"), "little")

    def similar(
        self, tokens: np.ndarray, size: int, threshold: Fraction
    ) -> Iterator[int]:
        """Yield the indices of the sets whose Jaccard similarity to the query set is at least ``threshold``.

        The overlap on an edge is counted once for its whole subtree. A subtree is pruned if its smallest set
        would miss the threshold even with the maximum possible overlap on the remaining tokens.
        """
        overlap_weight = threshold.numerator + threshold.denominator
        size_weight = threshold.numerator
        query_mask = self._mask(tokens)
        stack = [(self._root, 0)]
        while stack:
            node, overlap = stack.pop()
            overlap += (query_mask & node.edge).bit_count()
            max_overlap = overlap + min(
                (query_mask >> node.end).bit_count(), node.longest_rest
            )
            if overlap_weight * max_overlap < size_weight * (size + node.smallest):
                continue
            for member in node.members:
                if overlap_weight * overlap >= size_weight * (
                    size + self._sizes[member]
                ):
                    yield member
            stack += [(child, overlap) for child in node.children]
