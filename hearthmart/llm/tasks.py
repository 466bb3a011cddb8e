"""Run NumPy functions on size-bounded Arrow batches in Spark tasks, and materialize the results."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmart.llm.arrays import run_offsets
from hearthmart.operators.sizing import spread
from hearthmart.session import once
from hearthmart.sources.storage import make_scratch_folder, staged, write_bytes

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]
Store = Callable[[DataFrame], DataFrame]

BLOCK_BYTES = 2 << 20
BROADCAST_ROWS = 2_000_000

BATCH_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ROWS_PER_BLOCK = 10_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@once
def _distribute_library(sc: SparkContext) -> None:
    """Ship the package as a zip so executors can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{make_scratch_folder(spark, 'library')}/{package_dir.name}-tasks.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Each task holds several off-heap copies of its batch, and by default a text batch can be tens of megabytes.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release freed memory to the OS. Reused Python workers would otherwise retain their peak allocations."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def release_jvm_memory(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS, and return whether it supports this.

    Over a long sequence of jobs, the JIT compiler leaves 100 MB or more of off-heap memory held by the allocator.
    """

    def to_java_array(element_type, *items):
        java_array = spark.sparkContext._gateway.new_array(element_type, len(items))
        for index, item in enumerate(items):
            java_array[index] = item
        return java_array

    lang = spark._jvm.java.lang
    mbean_name = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = to_java_array(
        lang.Object,
        mbean_name,
        "systemTrimNativeHeap",
        to_java_array(lang.Object),
        to_java_array(lang.String),
    )
    # The MBeanServer implementation class isn't exported, so the method must be looked up on the interface.
    invoke_method = next(
        m
        for m in lang.Class.forName("javax.management.MBeanServer").getMethods()
        if m.getName() == "invoke"
    )
    try:
        invoke_method.invoke(
            lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JJavaError:
        return False
    return True


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields mappings of column names to lists or arrays."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )
        _release_memory()

    _distribute_library(rows.sparkSession.sparkContext)
    _limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], list[tuple]],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. Scales to many groups, but each must be bounded in size."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        output_rows = []
        for group in _split_by_key((batch, batch[key].to_numpy()) for batch in batches):
            output_rows += func(group)
            if len(output_rows) >= 10_000:
                yield dict(zip(column_names, zip(*output_rows)))
                output_rows = []
        if output_rows:
            yield dict(zip(column_names, zip(*output_rows)))

    column_names = StructType.fromDDL(schema).names
    return map_batches(
        spread(rows, key).sortWithinPartitions(key), process_partition, schema
    )


def _split_by_key(
    keyed_batches: Iterable[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each run of consecutive rows with the same key."""
    pending_slices, current_key = [], None
    for batch, keys in keyed_batches:
        for start, stop in pairwise(run_offsets(keys).tolist()):
            if pending_slices and keys[start] != current_key:
                yield pa.concat_batches(pending_slices)
                pending_slices = []
            pending_slices.append(batch[start:stop])
            current_key = keys[start]
    if pending_slices:
        yield pa.concat_batches(pending_slices)


def rebatch_by_size(
    batches: Batches, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches at row boundaries to about ``size`` bytes each, estimated from the ``text`` column."""

    def assign_batch_ids() -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        total_bytes = 0
        for batch in filter(len, batches):
            lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            end_offsets = total_bytes + np.cumsum(
                np.maximum(lengths, size // _ROWS_PER_BLOCK)
            )
            total_bytes = end_offsets[-1]
            yield batch, end_offsets // size

    for output_batch in _split_by_key(assign_batch_ids()):
        yield output_batch
        if size > BLOCK_BYTES:
            _release_memory()


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a function that stages a DataFrame in shared storage until the context exits."""

    def store(rows: DataFrame) -> DataFrame:
        staged_df = stack.enter_context(staged(rows))
        release_jvm_memory(rows.sparkSession)
        return staged_df

    with ExitStack() as stack:
        yield store


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_few_rows(table: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it has few rows; otherwise fall back to a shuffle join."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
