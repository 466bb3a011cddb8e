"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmart.functions.sql import exprs, comma_separated


def newest(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each ``key``, with the key's row count in ``copies``.

    Nulls sort first, and null keys compare as equal. Only the key and ordering columns are returned.
    Because this is an aggregation, it reduces hot keys before the shuffle and also works on streams.
    """
    sort_fields = comma_separated(column for column in order_by if column not in key)
    # This is a sort-based aggregation. IDs often share a prefix, so a leading hash makes the sort much cheaper.
    grouped = df.groupBy(*exprs(f"xxhash64({comma_separated(key)})", *key))
    latest = grouped.agg(
        *exprs(f"max(struct({sort_fields})) AS winner", "count(*) AS copies")
    )
    return latest.selectExpr(*key, "winner.*", "copies")
