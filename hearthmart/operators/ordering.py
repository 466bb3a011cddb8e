"""Row numbers and running aggregates over windows that are too large for one task.

Both range-partition the rows, compute within each partition, and apply an offset from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import exprs, comma_separated
from hearthmart.operators.sizing import broadcast_if_small, estimate_input_bytes
from hearthmart.sources.storage import materialize

ROWS_PER_TASK = 100_000
BYTES_PER_TASK = 32 << 20

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
}


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and materialize ``df``, adding the partition ID (``_slice``) and row index (``_position``).

    Range bounds are sampled, so they can differ between runs of the sort. Materializing one run
    ensures that all downstream steps, including retries, see the same partitions.
    """
    indexed = df.orderBy(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        f"monotonically_increasing_id() & {(1 << _ROW_BITS) - 1} AS _position",
    )
    return materialize(indexed)


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add a consecutive 1-based row number as ``output_column``. ``order_by`` must have no ties.

    ``df`` must not be much larger than its input files, because a small input is numbered in a single task.
    """
    if estimate_input_bytes(df) <= BYTES_PER_TASK:
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.selectExpr(
            f"monotonically_increasing_id() + 1 AS {output_column}", "*"
        )
    partitioned = _materialize_range_partitions(df, order_by)
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    row_number_expr = f"array({comma_separated(f'{offset}L' for offset in offsets)})[_slice] + _position"
    return partitioned.selectExpr(f"{row_number_expr} AS {output_column}", *df.columns)


def with_preceding_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_function: str,
    value_expr: str,
    output_column: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``output_column``: the ``sum`` or ``max`` of ``value_expr`` over the preceding rows with the same key.

    The result is null for each key's first row. Keys must not be null. Keys with at most
    ``rows_per_task`` rows use a regular window; hot keys are split across range partitions.
    """

    def build_window_expr(
        expr: str, partition_columns: Sequence[str], sort_columns: Sequence[str]
    ) -> str:
        return f"{agg_function}({expr}) OVER (PARTITION BY {comma_separated(partition_columns)} ORDER BY {comma_separated(sort_columns)} {_PRECEDING_ROWS_FRAME})"

    df = materialize(df)
    window_expr = f"{build_window_expr(value_expr, key, order_by)} AS {output_column}"
    hot_keys = df.groupBy(*key).count().filter(f"count > {rows_per_task}").drop("count")
    if hot_keys.isEmpty():
        return df.selectExpr("*", window_expr)

    hot_keys = broadcast_if_small(materialize(hot_keys))
    partitioned = _materialize_range_partitions(
        df.join(hot_keys, list(key), "left_semi"), [*key, *order_by]
    )
    offsets = (
        partitioned.groupBy(*key, "_slice")
        .agg(*exprs(f"{agg_function}({value_expr}) AS _whole"))
        .selectExpr(
            *key,
            "_slice",
            f"{build_window_expr('_whole', key, ['_slice'])} AS _carried",
        )
        .filter("_carried IS NOT NULL")
    )
    # Only a partition's first key can continue from an earlier one, so at most one row per partition is broadcast.
    hot_key_results = (
        partitioned.selectExpr(
            "*",
            f"{build_window_expr(value_expr, [*key, '_slice'], ['_position'])} AS _own",
        )
        .join(F.broadcast(offsets), [*key, "_slice"], "left")
        .selectExpr(
            *df.columns,
            f"{_COMBINE_TEMPLATES[agg_function].format('_own', '_carried')} AS {output_column}",
        )
    )
    return hot_key_results.unionByName(
        df.join(hot_keys, list(key), "left_anti").selectExpr("*", window_expr)
    )
