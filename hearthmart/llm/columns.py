"""Column helpers for operators built entirely from Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan. Stride doubling (Hillis-Steele) takes O(n log n) rather than O(n^2)."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def get_levels(array: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)

    return let(values, lambda array: F.aggregate(get_levels(array), array, scan_level))
