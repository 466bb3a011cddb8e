"""Scratch and versioned folders on the cluster's shared file system.

Data is never overwritten. Each write goes to a new folder that becomes visible only once its commit file is
written, so readers never see a partial write and a failed job leaves the last committed state intact.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.sizing import estimate_input_bytes
from hearthmart.session import with_session_defaults

MAX_SORTED_BYTES = 1 << 20
# Allows one output partition per input file. Spark's defaults limit a task to about 32 input files.
_OPEN_FILES_PER_TASK = 40


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it is missing, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's entries. They are fetched from the JVM as one string to avoid a slow Py4J call per name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(children):
        return []
    # Names can't contain a slash, so it is safe to split on the parent URI.
    separator = f",{children[0].getParent().toString().rstrip('/')}/"
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(children)[
        1:-1
    ]
    return sorted(f",{joined_paths}".split(separator)[1:])


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file."""
    temp_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthmart-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    path = make_folder(
        spark, f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def without_write_sort(rows: DataFrame) -> DataFrame:
    """Enable concurrent output writers for ``rows``, so that a partitioned write skips the per-task sort.

    A task with too many output partitions falls back to sorting its remaining rows. Small tables are still sorted.
    """
    if estimate_input_bytes(rows) <= MAX_SORTED_BYTES:
        return rows
    return with_session_defaults(
        rows, {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK)}
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT CAST(NULL AS STRUCT<{schema}>) AS nothing WHERE false"
    ).select("nothing.*")


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metrics. Unlike ``createDataFrame``, this needs no Python workers."""
    return spark.sql(
        f"SELECT inline(from_json(:rows, 'array<struct<{schema}>>'))",
        args={"rows": json.dumps(rows)},
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table, which truncates lineage and survives executor loss."""
    return write_table(rows, f"{make_scratch_folder(rows.sparkSession, 'stage')}/rows")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so that long-running jobs don't accumulate scratch data."""
    folder = make_scratch_folder(rows.sparkSession, "stage")
    try:
        yield write_table(rows, f"{folder}/rows")
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


@dataclass(frozen=True)
class Version:
    """A numbered version folder and its commit metadata."""

    number: int
    path: str
    note: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]


class VersionStore:
    """A commit log of the version folders under ``root``. Only one writer at a time is supported.

    Version n is committed by writing ``commits/<n>.json``, which points to its folder. Version numbers are
    contiguous, so an exponential search finds the latest in a few probes, without a directory listing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._known_count = 0

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first. Folders left by incomplete writes are ignored."""
        return map(self._read, range(self._count(), 0, -1))

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def numbered(self, number: int) -> Version:
        if not self._has(number):
            raise FileNotFoundError(f"{self.root} has no version {number}")
        return self._read(number)

    def begin(self) -> Version:
        number = self._count() + 1
        return Version(number, f"{self.root}/{number:06d}-{uuid.uuid4().hex[:8]}")

    def commit(self, version: Version, **note) -> Version:
        if self._has(version.number):
            raise FileExistsError(
                f"Another job has committed version {version.number} of {self.root}"
            )
        write_json(
            self.spark,
            self._commit_path(version.number),
            {"folder": version.name, "note": note},
        )
        return replace(version, note=note)

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/commits/{number:06d}.json"

    def _has(self, number: int) -> bool:
        return exists(self.spark, self._commit_path(number))

    def _read(self, number: int) -> Version:
        commit = read_json(self.spark, self._commit_path(number))
        return Version(number, f"{self.root}/{commit['folder']}", commit["note"])

    def _count(self) -> int:
        count, step = self._known_count, 1
        while self._has(count + step):
            count, step = count + step, 2 * step
        while step := step // 2:
            count += step * self._has(count + step)
        self._known_count = count
        return count


@contextmanager
def output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> Iterator[str]:
    """Yield the next version path under ``output_dir/name`` (a scratch folder if unset), and commit on success."""
    versions = VersionStore(
        spark,
        f"{output_dir}/{name}" if output_dir else make_scratch_folder(spark, name),
    )
    version = versions.begin()
    yield version.path
    versions.commit(version)
