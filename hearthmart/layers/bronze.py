"""Bronze layer: ingest export files into string-typed tables, skipping files whose content is unchanged.

Each ingestion appends the rows of new and revised files to ``<feed>/load=<id>`` and then commits a
manifest recording every file's hash and the load partition that contains its rows. A revised file's
earlier rows are only superseded on commit, so an ingestion that fails midway has no effect, and many
small exports are still written as a few large Parquet files.

A malformed file is quarantined in full. None of its rows are ingested, and previously ingested rows are retained.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hearthmart.feeds import FEEDS, LINEAGE_COLUMNS, Feed
from hearthmart.functions.sql import exprs, comma_separated, union_all
from hearthmart.layers.raw_tables import RawLayout
from hearthmart.operators.sizing import broadcast_if_small
from hearthmart.session import run_concurrently, map_concurrently
from hearthmart.sources import csv_files
from hearthmart.sources.deliveries import get_latest_deliveries, filter_feed_deliveries
from hearthmart.sources.storage import Version, VersionStore, create_empty_df, staged

MANIFEST_SCHEMA = (
    "file_name string, feed string, content_hash string, row_count bigint, load string, "
    "was_revised boolean, delivered_at timestamp_ntz, delivery_id bigint"
)
FILE_LOG_SCHEMA = "landing int, file_name string, feed string, status string, flaw string, content_hash string, rows_held bigint"
QUARANTINE_SCHEMA = (
    "landing int, file_name string, feed string, flaw string, content binary"
)

# A file redelivered with different content may change figures that have already been reported.
REVISED_FILE_ANOMALY = {
    "reason": "source_file_content_revised",
    "severity": "high",
    "action": "raise_to_client",
}
MALFORMED_FILE_ANOMALY = {
    "reason": "source_file_malformed",
    "severity": "high",
    "action": "quarantine",
}

# When a feed reaches this many load partitions, the smaller half is compacted into one.
MAX_LOADS = 30
RECORDS_PER_PIECE = 20_000

_MIN_BYTES_PER_TASK = 2 << 20
_MAX_BYTES_PER_TASK = 256 << 20
_IS_LANDED = "status IN ('new', 'updated')"


@dataclass(frozen=True)
class FeedIngestionMetrics:
    """File and row counts for one feed in a single ingestion."""

    files_new: int = 0
    files_updated: int = 0
    files_unchanged: int = 0
    rows_ingested: int = 0
    files_quarantined: int = 0


@dataclass(frozen=True)
class IngestionLogEntry:
    """Log entry for a single ingestion."""

    number: int
    path: str
    ingested_at: datetime
    feeds: dict[str, FeedIngestionMetrics]
    anomalies: list[dict]

    @property
    def changed_files(self) -> int:
        return sum(feed.files_new + feed.files_updated for feed in self.feeds.values())

    @classmethod
    def of(cls, version: Version) -> IngestionLogEntry:
        metadata = version.note
        feeds = {
            name: FeedIngestionMetrics(**metrics)
            for name, metrics in metadata["feeds"].items()
        }
        return cls(
            version.number,
            version.path,
            datetime.fromisoformat(metadata["ingested_at"]),
            feeds,
            metadata["anomalies"],
        )


class Bronze:
    """The raw tables and their manifest under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._log = VersionStore(spark, f"{root}/landings")

    def land_folder(
        self,
        folder: str,
        ingested_at: datetime | None = None,
        feeds: Iterable[Feed] = FEEDS,
        prefixes: Mapping[str, str] | None = None,
    ) -> IngestionLogEntry:
        """Ingest new and revised files for ``feeds`` from ``folder``. Rows from deleted files are retained."""
        feed_names = [feed.name for feed in feeds]
        files = csv_files.read_csv_files(self.spark, folder).selectExpr(
            "*",
            f"{csv_files.feed_name_sql('file_name', prefixes)} AS feed",
            "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at",
            "CAST(NULL AS BIGINT) AS delivery_id",
        )
        return self._land(
            self._beside_manifest(files.filter(files.feed.isin(feed_names))),
            ingested_at,
            seen_whole=feed_names,
        )

    def land_deliveries(
        self, deliveries: DataFrame, ingested_at: datetime | None = None
    ) -> IngestionLogEntry:
        """Ingest the latest delivery with non-null content per file name, unless a newer one was already ingested."""
        files = self._beside_manifest(
            get_latest_deliveries(
                filter_feed_deliveries(deliveries).filter("content IS NOT NULL")
            )
        )
        is_newer = "(delivered_at, delivery_id) > (held.delivered_at, held.delivery_id)"
        return self._land(files.filter(is_newer), ingested_at, seen_whole=[])

    def landings(self, after: int = 0) -> list[IngestionLogEntry]:
        """Return the ingestions with a version number greater than ``after``, oldest first."""
        recent_versions = takewhile(
            lambda version: version.number > after, self._log.newest_first()
        )
        return [IngestionLogEntry.of(version) for version in recent_versions][::-1]

    def file_log(self, ingestions: Sequence[IngestionLogEntry]) -> DataFrame:
        """Return every file's status per ingestion: new, updated, unchanged, quarantined or missing.

        ``content_hash`` and ``rows_held`` describe the file's data in the raw table after that ingestion.
        """
        return self._read(
            [f"{ingestion.path}/files" for ingestion in ingestions], FILE_LOG_SCHEMA
        )

    def quarantine(self, ingestions: Sequence[IngestionLogEntry]) -> DataFrame:
        """Return the files quarantined by ``ingestions``, with the rejection reason (``flaw``) and ``content``."""
        with_quarantine = [
            entry
            for entry in ingestions
            if any(feed.files_quarantined for feed in entry.feeds.values())
        ]
        return self._read(
            [f"{ingestion.path}/quarantine" for ingestion in with_quarantine],
            QUARANTINE_SCHEMA,
        )

    def manifest(self) -> DataFrame:
        """Return the current manifest, with one row per ingested file."""
        path, _ = self._state()
        return self._read([f"{self.root}/{path}"] if path else [], MANIFEST_SCHEMA)

    def table(self, feed: Feed) -> DataFrame:
        """Return the feed's raw table, with the union of its files' columns plus the lineage columns."""
        layout = self._state()[1][feed.name]
        return self._live_rows(feed.name, layout, list(layout.loads))

    def fields(self) -> DataFrame:
        """Unpivot all raw tables to one row per record and non-null field, using the source header names."""

        def unpivot_feed(feed: Feed) -> DataFrame:
            column_names = list(layouts[feed.name].columns)
            value_columns = [f"value_{i}" for i in range(len(column_names))]
            return (
                self.table(feed)
                .toDF(*value_columns, *LINEAGE_COLUMNS)
                .selectExpr(
                    "source_file",
                    "value_0 AS record_id",
                    f"posexplode(array({comma_separated(value_columns)})) AS (n, value)",
                )
                .withColumns(
                    {
                        "feed": F.lit(feed.name),
                        "column_name": F.lit(column_names)[F.col("n")],
                    }
                )
                .select("feed", "source_file", "record_id", "column_name", "value")
            )

        _, layouts = self._state()
        return union_all(map(unpivot_feed, FEEDS)).filter("value IS NOT NULL")

    def _read(self, paths: Sequence[str], schema: str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _state(self) -> tuple[str | None, dict[str, RawLayout]]:
        """Return the current manifest path, relative to the root, and each feed's layout."""
        latest = self._log.latest()
        if latest is None:
            return None, {feed.name: RawLayout.declared(feed) for feed in FEEDS}
        return latest.note["manifest"], {
            name: RawLayout(**layout) for name, layout in latest.note["layouts"].items()
        }

    def _load_path(self, feed: str, load_id: str) -> str:
        return f"{self.root}/{feed}/load={load_id}"

    def _live_rows(
        self, feed: str, layout: RawLayout, loads: Sequence[str]
    ) -> DataFrame:
        """Read the rows in ``loads``, excluding those superseded by a file revision."""
        if not loads:
            return create_empty_df(self.spark, layout.schema.toDDL())
        reader = self.spark.read.schema(layout.schema.add("load", "string")).option(
            "basePath", f"{self.root}/{feed}"
        )
        df = reader.parquet(*(self._load_path(feed, load_id) for load_id in loads))
        if layout.has_revisions:
            revised_files = self.manifest().filter(f"was_revised AND feed = '{feed}'")
            is_superseded = (df.source_file == revised_files.file_name) & (
                df.load != revised_files.load
            )
            df = df.join(revised_files, is_superseded, "left_anti")
        return df.drop("load")

    def _beside_manifest(self, files: DataFrame) -> DataFrame:
        """Add each file's ``content_hash`` and left-join its existing manifest entry as the ``held`` struct."""
        manifest_entries = broadcast_if_small(self.manifest()).selectExpr(
            "file_name", "struct(*) AS held"
        )
        return files.selectExpr("*", "sha2(content, 256) AS content_hash").join(
            manifest_entries, "file_name", "left"
        )

    def _land(
        self, files: DataFrame, ingested_at: datetime | None, seen_whole: Sequence[str]
    ) -> IngestionLogEntry:
        """Ingest ``files``. For feeds in ``seen_whole``, log previously ingested files not in ``files`` as missing."""
        ingested_at = ingested_at or datetime.now(UTC).replace(tzinfo=None)
        (manifest_path, layouts), version = self._state(), self._log.begin()
        with staged(_pieces(files)) as chunks:
            files = chunks.filter("piece = 0")
            stats_by_feed = _aggregate_file_stats(files)
            changed_feeds = [
                feed
                for feed, stats in stats_by_feed.items()
                if stats.files_new or stats.files_updated
            ]
            compacted_loads = {
                feed: self._merge_small_loads(
                    feed, layouts[feed], f"{version.name}-merged"
                )
                for feed in changed_feeds
            }

            def write_load(feed: str) -> RawLayout:
                stats = stats_by_feed[feed]
                layout = layouts[feed].with_names(header_names[feed])
                cores = self.spark.sparkContext.defaultParallelism
                num_partitions = max(
                    min(cores, stats.size // _MIN_BYTES_PER_TASK),
                    stats.size // _MAX_BYTES_PER_TASK,
                    1,
                )
                repartitioned_df = chunks.filter(
                    f"feed = '{feed}' AND {_IS_LANDED}"
                ).repartition(num_partitions, "file_name", "piece")
                layout.rows(repartitioned_df, ingested_at).write.parquet(
                    self._load_path(feed, version.name)
                )
                loads = compacted_loads[feed] | {version.name: stats.rows_ingested}
                return replace(
                    layout,
                    loads=loads,
                    has_revisions=layout.has_revisions or stats.files_updated > 0,
                )

            header_names = (
                _header_names(files.filter(_IS_LANDED)) if changed_feeds else {}
            )
            writes = [
                lambda: layouts.update(
                    map_concurrently(self.spark, write_load, changed_feeds)
                ),
                lambda: self._file_log(files, version.number, seen_whole).write.parquet(
                    f"{version.path}/files"
                ),
            ]
            if changed_feeds or any(
                stats.redelivered for stats in stats_by_feed.values()
            ):
                manifest_path = f"landings/{version.name}/manifest"
                entries = self._next_manifest(files, version.name, compacted_loads)
                writes.append(
                    lambda: entries.write.parquet(f"{self.root}/{manifest_path}")
                )
            if any(stats.files_quarantined for stats in stats_by_feed.values()):
                quarantined_files = files.filter("flaw IS NOT NULL")
                quarantined_files = quarantined_files.selectExpr(
                    f"{version.number} AS landing",
                    "file_name",
                    "feed",
                    "flaw",
                    "content",
                )
                writes.append(
                    lambda: quarantined_files.write.parquet(
                        f"{version.path}/quarantine"
                    )
                )
            run_concurrently(self.spark, *writes)

        layouts = {name: asdict(layout) for name, layout in layouts.items()}
        metadata = {
            "ingested_at": ingested_at.isoformat(),
            "manifest": manifest_path,
            "layouts": layouts,
            **_build_log_entry(stats_by_feed),
        }
        return IngestionLogEntry.of(self._log.commit(version, **metadata))

    def _merge_small_loads(
        self, feed: str, layout: RawLayout, name: str
    ) -> dict[str, int]:
        """Return the feed's loads, first compacting the smaller half into load ``name`` if ``MAX_LOADS`` is reached."""
        loads = dict(layout.loads)
        if len(loads) >= MAX_LOADS:
            small_loads = sorted(loads, key=loads.get)[: len(loads) // 2 + 1]
            self._live_rows(feed, layout, small_loads).hint("rebalance").write.parquet(
                self._load_path(feed, name)
            )
            loads[name] = sum(map(loads.pop, small_loads))
        return loads

    def _next_manifest(
        self,
        files: DataFrame,
        load_id: str,
        existing_loads: Mapping[str, Iterable[str]],
    ) -> DataFrame:
        """Upsert valid ``files`` into the manifest. Loads absent from a feed's ``existing_loads`` were just compacted."""
        valid_files = files.filter("flaw IS NULL")
        entries = valid_files.selectExpr(
            "file_name",
            "feed",
            "content_hash",
            f"if({_IS_LANDED}, row_count, held.row_count) AS row_count",
            f"if({_IS_LANDED}, '{load_id}', held.load) AS load",
            "status = 'updated' OR held.was_revised IS TRUE AS was_revised",
            "delivered_at",
            "delivery_id",
        )
        is_compacted = F.lit(False)
        for feed, loads in existing_loads.items():
            is_compacted |= (F.col("feed") == feed) & ~F.col("load").isin(
                load_id, *loads
            )
        entries = (
            self.manifest()
            .join(valid_files, "file_name", "left_anti")
            .unionByName(entries)
        )
        updated_load = F.when(is_compacted, f"{load_id}-merged").otherwise(
            F.col("load")
        )
        return entries.withColumn("load", updated_load).hint("rebalance")

    def _file_log(
        self, files: DataFrame, number: int, seen_whole: Sequence[str]
    ) -> DataFrame:
        present_files = files.selectExpr(
            "file_name",
            "feed",
            "status",
            "flaw",
            f"if({_IS_LANDED}, content_hash, held.content_hash) AS content_hash",
            f"if({_IS_LANDED}, row_count, coalesce(held.row_count, 0)) AS rows_held",
        )
        missing_files = (
            self.manifest()
            .filter(F.col("feed").isin(*seen_whole))
            .join(files, "file_name", "left_anti")
        )
        missing_files = missing_files.selectExpr(
            "file_name",
            "feed",
            "'missing' AS status",
            "content_hash",
            "row_count AS rows_held",
        )
        return (
            union_all([present_files, missing_files])
            .selectExpr(f"{number} AS landing", "*")
            .hint("rebalance")
        )


def _pieces(files: DataFrame) -> DataFrame:
    """Add each file's ``status`` and split the records of changed files into chunks, one row per chunk.

    Only quarantined files retain their ``content``. Unchanged files are not parsed.
    """
    files_to_parse = files.withColumn(
        "content", F.expr("if(held.content_hash = content_hash, NULL, content)")
    )
    status_expr = """CASE WHEN content IS NULL THEN 'unchanged' WHEN flaw IS NOT NULL THEN 'quarantined'
                     WHEN held IS NULL THEN 'new' ELSE 'updated' END AS status"""
    chunk_starts = f"sequence(1, greatest(size(records), 1), {RECORDS_PER_PIECE})"
    metadata_columns = [column for column in files.columns if column != "content"]
    return (
        csv_files.with_records(files_to_parse)
        .selectExpr(
            *metadata_columns,
            "header",
            "flaw",
            status_expr,
            "bigint(length(content)) AS size",
            "bigint(size(records)) AS row_count",
            "if(flaw IS NULL, NULL, content) AS content",
            f"transform({chunk_starts}, first -> slice(records, first, {RECORDS_PER_PIECE})) AS pieces",
        )
        .selectExpr("* EXCEPT (pieces)", "posexplode_outer(pieces) AS (piece, records)")
    )


def _aggregate_file_stats(files: DataFrame) -> dict[str, Row]:
    """Return file counts by status, and the rows and bytes to ingest, for each feed that has files."""
    aggregations = exprs(
        *(
            f"count_if(status = '{name}') AS files_{name}"
            for name in ("new", "updated", "unchanged", "quarantined")
        ),
        "count_if(status = 'unchanged' AND delivery_id IS NOT NULL) AS redelivered",
        f"sum(if({_IS_LANDED}, row_count, 0)) AS rows_ingested",
        f"sum(if({_IS_LANDED}, size, 0)) AS size",
    )
    return {
        stats.feed: stats
        for stats in files.groupBy("feed").agg(*aggregations).collect()
    }


def _header_names(files: DataFrame) -> dict[str, list[str]]:
    names = files.selectExpr("feed", "explode(header) AS name")
    return dict(names.groupBy("feed").agg(F.collect_set("name")).collect())


def _build_log_entry(stats_by_feed: Mapping[str, Row]) -> dict:
    """Build ingestion metrics for every feed, and anomalies for feeds with revised or malformed files."""
    default_metrics = asdict(FeedIngestionMetrics())
    metrics = {feed.name: default_metrics for feed in FEEDS}
    metrics |= {
        feed: {name: stats[name] for name in default_metrics}
        for feed, stats in stats_by_feed.items()
    }
    anomalies = [
        {"feed": feed, "files_affected": counts[metric], **anomaly}
        for feed, counts in metrics.items()
        for metric, anomaly in (
            ("files_updated", REVISED_FILE_ANOMALY),
            ("files_quarantined", MALFORMED_FILE_ANOMALY),
        )
        if counts[metric]
    ]
    return {"feeds": metrics, "anomalies": anomalies}
