"""Versioned Parquet tables: a keyed table that supports upserts and deletes, and an append-only table.

A keyed table is bucketed by a hash of its first key column and sorted by key within each bucket.
It is merge-on-read: each change writes only its own rows, and reads filter out rows superseded by a later
change to the same key. A bucket with too many pending changes is compacted without rewriting the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmart.functions.sql import exprs, union_all
from hearthmart.operators.joins import skew_join
from hearthmart.operators.key_filter import KeyBloomFilter
from hearthmart.operators.sizing import repartition_for_write, is_large, get_task_count
from hearthmart.sources.storage import (
    Version,
    VersionStore,
    child_names,
    create_empty_df,
)

MAX_PENDING_CHANGES = 16
# Limit broadcasts by row count: keys compress so well that Spark's file size estimate would broadcast millions.
MAX_BROADCAST_KEYS = 200_000


class KeyedTable:
    """A table under ``root`` that is upserted by ``key``. A key may have several rows, and matching is null-safe.

    The number of ``buckets`` is fixed by the first write and defaults to the session's task count.
    With a single bucket, rows are written without a shuffle or a sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        buckets: int | None = None,
        max_pending_changes: int = MAX_PENDING_CHANGES,
    ):
        self.spark = spark
        self.key = list(key)
        self._versions = VersionStore(spark, root)
        self._first_buckets = buckets or get_task_count(spark)
        self._max_pending_changes = max_pending_changes

    @property
    def note(self) -> dict | None:
        """The metadata passed with the latest commit, or ``None`` before the first commit."""
        latest = self._versions.latest()
        return latest.note["about"] if latest else None

    def exists(self) -> bool:
        return self.note is not None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        If ``keys`` is given, semi-join to it on the key columns it contains, which must include the first.
        Other buckets are pruned, and the scan skips data outside the requested key range.
        """
        latest = self._versions.latest()
        if latest is None:
            raise FileNotFoundError(
                f"Nothing has been stored in {self._versions.root} yet"
            )
        if keys is None:
            return self._current(latest, range(len(latest.note["buckets"]))).drop(
                "_version"
            )
        bucket_key = F.col(self.key[0])
        lookup_keys = keys.select(*(name for name in self.key if name in keys.columns))
        bucket = self._bucket(_get_version_schema(latest), len(latest.note["buckets"]))
        key_stats = (
            F.collect_set(bucket),
            F.min(bucket_key),
            F.max(bucket_key),
            F.count(bucket_key),
            F.count("*"),
        )
        buckets, min_key, max_key, non_null_count, key_count = lookup_keys.agg(
            *key_stats
        ).first()
        in_range = bucket_key.between(min_key, max_key) | (
            bucket_key.isNull() if non_null_count < key_count else F.lit(False)
        )

        def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
            return skew_join(rows, keys, keys.columns, "left_semi")

        if key_count <= MAX_BROADCAST_KEYS:
            matched = self._current(
                latest,
                buckets,
                lambda rows: semi_join(rows.filter(in_range), F.broadcast(lookup_keys)),
            )
        else:
            key_casts = {
                name: F.col(name).cast(_get_version_schema(latest)[name].dataType)
                for name in lookup_keys.columns
            }
            bloom_filter = KeyBloomFilter.of(lookup_keys.withColumns(key_casts))
            matched = self._current(
                latest,
                buckets,
                lambda rows: bloom_filter.passing(rows.filter(in_range)),
            )
            matched = semi_join(matched, lookup_keys.distinct().hint("merge"))
        return matched.drop("_version")

    def untouched(self) -> DataFrame:
        """Return the current rows whose keys were not part of the latest commit."""
        latest = self._versions.latest()
        rows = self._current(latest, range(len(latest.note["buckets"])))
        return rows.filter(f"_version < {latest.number}").drop("_version")

    def mentioned_keys(self) -> DataFrame:
        """Return the key of every stored row. Superseded and deleted rows are included, so no join is needed."""
        latest = self._versions.latest()
        return self._stored(latest, list(chain(*latest.note["buckets"]))).select(
            *self.key
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None, **note) -> DataFrame:
        """Write ``rows``, replacing all existing rows with the same keys, and return them as stored.

        A row with ``is_deleted`` set to true is a tombstone that deletes its key. Streaming batches pass
        their ``batch_id`` so that the write is idempotent when retried after a failure.
        """
        latest = self._versions.latest()
        if (
            latest is None
            or batch_id is None
            or latest.note["about"].get("batch_id") != batch_id
        ):
            latest = self._change(latest, rows, {"batch_id": batch_id, **note})
        folders = [
            path
            for path in chain(*latest.note["buckets"])
            if path.startswith(f"{latest.name}/rows")
        ]
        return self._stored(latest, folders).drop("_version")

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching ``keys`` and upsert ``rows`` in a single commit."""
        if not self.exists():
            self.upsert(rows)
            return
        tombstones = (
            keys.select(*self.key).distinct().withColumn("is_deleted", F.lit(True))
        )
        self.upsert(
            union_all([rows.withColumn("is_deleted", F.lit(False)), tombstones])
        )

    def _bucket(self, schema: StructType, buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.key[0]).cast(schema[self.key[0]].dataType)),
            F.lit(buckets),
        )

    def _stored(self, version: Version, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(
                self.spark, _get_version_schema(version).toNullable().toDDL()
            )
        return self.spark.read.schema(_get_version_schema(version)).parquet(
            *(f"{self._versions.root}/{path}" for path in folders)
        )

    def _current(
        self,
        version: Version,
        buckets: Iterable[int],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Merge each bucket's folders, listed oldest first. ``key_filter`` drops whole keys before any shuffle."""
        bucket_folders = [version.note["buckets"][bucket] for bucket in buckets]
        rows = self._stored(
            version, [path for folders in bucket_folders for path in folders[:1]]
        )
        if change_folders := [
            path for folders in bucket_folders for path in folders[1:]
        ]:
            changes = self._stored(version, change_folders)
            rows = rows.union(changes)
            can_broadcast = changes.count() <= MAX_BROADCAST_KEYS
            if key_filter:
                rows = self._last_mentioned(
                    key_filter(rows), key_filter(changes), can_broadcast
                )
            elif can_broadcast or not is_large(rows):
                rows = self._last_mentioned(rows, changes, can_broadcast)
            else:
                duplicate_keys = KeyBloomFilter.of_repeats(rows.select(*self.key))
                merged = self._last_mentioned(
                    duplicate_keys.passing(rows),
                    duplicate_keys.passing(changes),
                    can_broadcast,
                )
                rows = merged.unionByName(duplicate_keys.failing(rows))
        elif key_filter:
            rows = key_filter(rows)
        return rows.filter("NOT is_deleted").drop("is_deleted")

    def _last_mentioned(
        self, rows: DataFrame, changes: DataFrame, can_broadcast: bool
    ) -> DataFrame:
        latest_versions = changes.groupBy(*self.key).agg(
            *exprs("max(_version) AS _last_version")
        )
        rows = skew_join(
            rows,
            latest_versions.hint("broadcast" if can_broadcast else "merge"),
            self.key,
            "left",
        )
        return rows.filter("(_version < _last_version) IS NOT TRUE").drop(
            "_last_version"
        )

    def _change(self, latest: Version | None, rows: DataFrame, about: dict) -> Version:
        def write_buckets(
            rows: DataFrame, name: str, version_number: int
        ) -> StructType:
            if "is_deleted" not in rows.columns:
                rows = rows.withColumn("is_deleted", F.lit(False))
            rows = rows.withColumn("_version", F.lit(version_number))
            if len(buckets) == 1:
                rows.write.parquet(f"{version.path}/{name}/bucket=0")
            else:
                bucketed = repartition_for_write(
                    rows.withColumn("bucket", self._bucket(rows.schema, len(buckets))),
                    "bucket",
                )
                sorted_rows = bucketed.sortWithinPartitions("bucket", *self.key)
                sorted_rows.write.partitionBy("bucket").parquet(
                    f"{version.path}/{name}"
                )
            for child in child_names(self.spark, f"{version.path}/{name}"):
                if child.startswith("bucket="):
                    buckets[int(child.removeprefix("bucket="))].append(
                        f"{version.name}/{name}/{child}"
                    )
            return rows.schema

        version = self._versions.begin()
        prev_buckets = latest.note["buckets"] if latest else [[]] * self._first_buckets
        to_compact = [
            bucket
            for bucket, folders in enumerate(prev_buckets)
            if len(folders) > self._max_pending_changes
        ]
        buckets = [
            [] if bucket in to_compact else list(folders)
            for bucket, folders in enumerate(prev_buckets)
        ]
        if to_compact:
            write_buckets(
                self._current(latest, to_compact).drop("_version"),
                "folded",
                latest.number,
            )
        schema = write_buckets(rows, "rows", version.number)
        return self._versions.commit(
            version, about=about, buckets=buckets, schema=schema.jsonValue()
        )


class AppendOnlyTable:
    """A table of all batches appended under ``root``. Appending never reads or rewrites existing data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = VersionStore(spark, root)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows``, unless the latest commit has the same ``batch_id``."""
        latest = self._versions.latest()
        if latest is None or latest.note["batch_id"] != batch_id:
            version = self._versions.begin()
            rows.write.parquet(version.path)
            self._versions.commit(
                version, batch_id=batch_id, schema=rows.schema.jsonValue()
            )

    def read(self) -> DataFrame:
        versions = list(self._versions.newest_first())
        if not versions:
            raise FileNotFoundError(
                f"Nothing has been stored in {self._versions.root} yet"
            )
        return self.spark.read.schema(_get_version_schema(versions[0])).parquet(
            *(version.path for version in versions)
        )


def _get_version_schema(version: Version) -> StructType:
    return StructType.fromJson(version.note["schema"])
