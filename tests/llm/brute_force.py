"""Brute-force reference implementations shared by several tests."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from tests.llm.made_up import split_words


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    sets: dict[int, set], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
