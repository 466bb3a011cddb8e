"""Compute connected components from edges, either within one task or across a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.operators.components import connected_components


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its component, given undirected edges between ``src`` and ``dst``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def with_components(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``key`` in each row's component, given ``edges`` between ``a`` and ``b``."""
    components = connected_components(edges).toDF(key, "component_id")
    return df.join(components, key, "left").withColumn(
        "component_id", F.coalesce("component_id", key)
    )
