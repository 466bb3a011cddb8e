"""Base class for streaming jobs, each with an input folder of Parquet files, a checkpoint, and stored tables.

Corrections may refer to any earlier row, so no job sets a watermark or drops late data.
Every batch is applied idempotently, which gives exactly-once results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthmart.sources import storage
from hearthmart.sources.landed import INPUT_SCHEMAS

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_START_LOCK = Lock()


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured. State retains every id and may outgrow the heap."""
    with _START_LOCK:
        is_unset = spark.conf.get(_STATE_STORE_SETTING, None) is None
        if is_unset:
            spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(_STATE_STORE_SETTING)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``."""

    input_table: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan. If it aggregates, each batch contains only the updated groups."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its stored tables."""

    def start(
        self, input_dir: str, max_files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start streaming files from ``input_dir`` and its subfolders, resuming from the checkpoint."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[self.input_table]).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        with _use_disk_state_store(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_dir: str, max_files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir, max_files_per_batch, availableNow=True).awaitTermination()

    def replay(
        self,
        history: DataFrame,
        partition_key: str = "source_file",
        num_partitions: int = 3,
    ) -> DataFrame:
        """Backfill the job from a table and return its result.

        Rows are hash-partitioned by ``partition_key`` and arrive one partition at a time, in no particular
        order. The job stops after each partition and resumes from its checkpoint for the next.
        """
        folder = storage.make_scratch_folder(self.spark, "replay")
        pending_dir = f"{folder}/pending"
        input_dir = storage.make_folder(self.spark, f"{folder}/inbox")
        partitioned_df = history.selectExpr(
            "*", f"pmod(xxhash64({partition_key}), {num_partitions}) AS wave"
        )
        storage.without_write_sort(partitioned_df).write.partitionBy("wave").parquet(
            pending_dir
        )
        partitions = [
            name
            for name in storage.child_names(self.spark, pending_dir)
            if name.startswith("wave=")
        ]
        if not partitions:
            partitions = ["wave=0"]
            history.write.parquet(f"{pending_dir}/wave=0")
        for partition in partitions:
            storage.move(
                self.spark, f"{pending_dir}/{partition}", f"{input_dir}/{partition}"
            )
            self.catch_up(input_dir)
        return self.result()
