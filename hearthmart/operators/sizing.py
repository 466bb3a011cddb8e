"""Broadcast and partitioning decisions based on table size estimates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.session import bind_to_session, with_session_defaults

SMALL_TABLE_BYTES = 1 << 20
LARGE_INPUT_BYTES = 32 << 20
# Exports are highly compressed, so their rows take at least ten times this size in a sort or a hash table.
TASK_BYTES = 16 << 20

_SHUFFLED_PER_STORED_BYTE = 2
_UNKNOWN_BYTES = 1 << 60


def estimate_table_bytes(table: DataFrame) -> int:
    """Return the optimizer's estimate of a table's file size, which is very large if unknown. Triggers no job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_scan_sizes(rows: DataFrame) -> list[int]:
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())]


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the files that a plan scans. Triggers no job."""
    return sum(_get_scan_sizes(rows))


def is_small(table: DataFrame) -> bool:
    return estimate_table_bytes(table) <= SMALL_TABLE_BYTES


def is_large(rows: DataFrame) -> bool:
    """Return whether a plan's input is large enough to justify an extra job that avoids a shuffle."""
    return not rows.isStreaming and estimate_input_bytes(rows) > LARGE_INPUT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a stored lookup table if it is within the size limit; otherwise leave it to a shuffle join."""
    return F.broadcast(table) if is_small(table) else table


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def with_bounded_task_size(rows: DataFrame) -> DataFrame:
    """Configure ``rows`` for tasks of about ``TASK_BYTES``, so a larger input gets more tasks rather than larger ones.

    The settings also apply to derived DataFrames. Sizes set explicitly on the session take precedence.
    File splits depend on the session that opened the files, so read them with ``read_with_bounded_splits``.
    """
    if not is_large(rows):
        return rows
    max_scan_bytes = max(
        (size for size in _get_scan_sizes(rows) if size < _UNKNOWN_BYTES), default=0
    )
    num_partitions = max(
        get_task_count(rows.sparkSession),
        _SHUFFLED_PER_STORED_BYTE * max_scan_bytes // TASK_BYTES,
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    return with_session_defaults(
        rows, {name: str(value) for name, value in settings.items()}
    )


def read_with_bounded_splits(
    spark: SparkSession, read_table: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load a table with ``read_table``, using file splits of about ``TASK_BYTES`` if it is large."""
    table = read_table(spark)
    return (
        bind_to_session(read_table(with_bounded_task_size(table).sparkSession), spark)
        if is_large(table)
        else table
    )


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all cores before a step that multiplies the row count.

    Adaptive execution sizes tasks by their input bytes, so it would give such a step too few tasks.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *columns)


def repartition_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows by ``columns`` before a partitioned write to limit the number of files per partition.

    Stateful streaming queries run without adaptive execution, in which case Spark ignores the rebalance hint.
    """
    is_adaptive = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return (
        rows.hint("rebalance", *columns) if is_adaptive else rows.repartition(*columns)
    )
