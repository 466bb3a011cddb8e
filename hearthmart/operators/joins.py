"""Joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmart.functions.sql import comma_separated


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that was just aggregated by the join key. The join is null-safe.

    A plain join would run in the same stage as the aggregation, where adaptive execution can't split a
    skewed partition. Joining on a struct of the key forces a separate shuffle of the lookup, so Spark
    broadcasts it if it is small at runtime and otherwise splits a hot key across tasks.
    """
    packed_key_expr = f"struct({comma_separated(on)}) AS _packed_key"
    packed_lookup = lookup.selectExpr(
        packed_key_expr, *(column for column in lookup.columns if column not in on)
    )
    return (
        df.selectExpr("*", packed_key_expr)
        .join(packed_lookup, "_packed_key", how)
        .drop("_packed_key")
    )
