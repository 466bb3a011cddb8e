"""Assign unit vectors to the leaves of a forest of spill trees (random-projection trees with overlapping splits).

Each node splits on a random hyperplane through the origin of the centred vectors, and vectors near the
hyperplane go to both children. A node's projection direction is derived from a hash of its path, so all
tasks use the same trees without storing them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np

from hearthmart.llm.arrays import lengths_to_offsets, mix64

_NUM_DIRECTIONS = 2048
_NORMAL = NormalDist()


@dataclass(frozen=True)
class SpillForest:
    """A forest of spill trees whose depth is chosen to meet ``leaf_size`` and tree count to meet ``recall``.

    ``recall`` is the expected fraction of pairs found at exactly the threshold; more similar pairs have higher
    recall. ``spill`` is half the overlap width of a split, in standard deviations of the projections. If more
    than ``max_trees`` trees would be needed, shallower trees with larger leaves are used to preserve recall.
    """

    leaf_size: int = 256
    spill: float = 0.1
    recall: float = 0.999
    max_trees: int = 64
    seed: int = 0

    def __post_init__(self):
        if (
            self.leaf_size < 1
            or self.max_trees < 1
            or not 0 <= self.spill <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "A forest needs leaves and trees, a spill from 0 to 1, and a recall between 0 and 1"
            )

    def plan(
        self, num_vectors: int, spread: float, threshold: float
    ) -> tuple[int, int]:
        """Return the depth and tree count for ``num_vectors`` unit vectors with the given RMS ``spread``."""
        child_fraction = _NORMAL.cdf(self.spill)
        depth = max(
            0, math.ceil(math.log(self.leaf_size / num_vectors, child_fraction))
        )
        collision_prob = 1 - _separation_probability(
            round(min((1 - threshold) / max(spread**2, 1e-9), 1), 3), self.spill
        )
        while depth and collision_prob < 1:
            num_trees = math.ceil(
                math.log1p(-self.recall) / math.log1p(-(collision_prob**depth))
            )
            if num_trees <= self.max_trees:
                return depth, num_trees
            depth -= 1
        return depth, 1

    def leaves(
        self,
        centred_vectors: np.ndarray,
        spreads: np.ndarray,
        roots: np.ndarray,
        plans: np.ndarray,
    ):
        """Return each vector's leaf IDs across its trees as a ragged array. ``plans`` holds each vector's ``plan``."""
        directions, (depths, tree_counts), assignments = (
            _generate_random_directions(self.seed, centred_vectors.shape[1]),
            plans.T,
            [],
        )
        for tree in range(tree_counts.max()):
            rows = np.flatnonzero(tree_counts > tree)
            nodes = mix64(mix64(roots[rows]) + tree)
            for level in range(depths.max() + 1):
                is_leaf = depths[rows] == level
                assignments.append((rows[is_leaf], nodes[is_leaf]))
                rows, nodes = rows[~is_leaf], nodes[~is_leaf]
                projections = np.einsum(
                    "ij,ij->i",
                    centred_vectors[rows],
                    directions[nodes % _NUM_DIRECTIONS],
                )
                left_mask = projections <= self.spill * spreads[rows]
                right_mask = projections > -self.spill * spreads[rows]
                rows = np.concatenate([rows[left_mask], rows[right_mask]])
                nodes = mix64(
                    np.concatenate([nodes[left_mask] + 1, nodes[right_mask] + 2])
                )
        rows, nodes = map(np.concatenate, zip(*assignments))
        return nodes[np.argsort(rows, kind="stable")].view(
            np.int64
        ), lengths_to_offsets(np.bincount(rows))


@lru_cache(maxsize=4)
def _generate_random_directions(seed: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((_NUM_DIRECTIONS, dimensions))


@lru_cache(maxsize=4096)
def _separation_probability(decorrelation: float, spill: float) -> float:
    """Estimate the probability that a split separates two standard normal projections.

    The projections have correlation ``1 - decorrelation``.
    """
    if not decorrelation:
        return 0.0
    half_gap_dist = NormalDist(0, math.sqrt(decorrelation / 2))
    midpoint_dist = NormalDist(0, math.sqrt(1 - decorrelation / 2))
    half_gaps = (
        half_gap_dist.inv_cdf(0.5 + (step + 0.5) / 1000) for step in range(500)
    )
    return (
        sum(
            2 * midpoint_dist.cdf(half_gap - spill) - 1
            for half_gap in half_gaps
            if half_gap > spill
        )
        / 500
    )
