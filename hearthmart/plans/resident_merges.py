"""Incremental merges of newly landed exports into the care history and resident-day tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.feeds import CARE_CHANGES
from hearthmart.functions.dates import Period
from hearthmart.layers import cleaning, entities
from hearthmart.operators import spans
from hearthmart.operators.joins import skew_join
from hearthmart.operators.sizing import spread
from hearthmart.session import map_concurrently
from hearthmart.sources.keyed_table import KeyedTable
from hearthmart.sources.storage import VersionStore, write_table


class ResidentRecords:
    """State persisted between incremental merges: each resident's current snapshot and care changes."""

    def __init__(self, root: str, communities: DataFrame):
        self.spark = communities.sparkSession
        self.communities = communities
        self.snapshots = KeyedTable(
            self.spark, f"{root}/current_snapshots", ["resident_id"]
        )
        self.changes = KeyedTable(self.spark, f"{root}/care_changes", ["resident_id"])

    def absorb(self, raw_snapshots: DataFrame, raw_changes: DataFrame) -> None:
        """Upsert a batch of raw rows, reading and writing only the residents in the batch."""

        def union_with_existing(df: DataFrame, table: KeyedTable) -> DataFrame:
            return (
                df.unionByName(table.read(keys=df).selectExpr(*df.columns))
                if table.exists()
                else df
            )

        snapshots = union_with_existing(
            cleaning.filter_known_community_snapshots(raw_snapshots, self.communities),
            self.snapshots,
        )
        changes = union_with_existing(
            cleaning.select_raw_columns(raw_changes, CARE_CHANGES), self.changes
        )
        latest_by_table = {
            self.snapshots: entities.current_snapshots(snapshots),
            self.changes: cleaning.parse_columns(
                cleaning.get_latest_records(changes, CARE_CHANGES), CARE_CHANGES
            ),
        }
        map_concurrently(
            self.spark,
            lambda table: table.upsert(latest_by_table[table].drop("copies")),
            latest_by_table,
        )


class CareHistory:
    """The SCD Type 2 history of care levels, stored under ``root``.

    A backdated event can shorten any of a resident's versions or replace the initial one, so a merge
    recomputes all versions for the residents in the batch. Other residents aren't rewritten.
    """

    def __init__(self, root: str, communities: DataFrame):
        self._records = ResidentRecords(root, communities)
        self._versions = KeyedTable(
            communities.sparkSession, f"{root}/care_versions", ["resident_id"]
        )

    def merge(self, raw_snapshots: DataFrame, raw_changes: DataFrame) -> None:
        records = self._records
        records.absorb(raw_snapshots, raw_changes)
        affected_ids = raw_snapshots.select("resident_id").union(
            raw_changes.select("resident_id")
        )
        keys = affected_ids if self._versions.exists() else None
        versions = entities.care_versions(
            records.snapshots.read(keys), records.changes.read(keys)
        )
        self._versions.replace(affected_ids, versions)

    def versions(self) -> DataFrame:
        return self._versions.read()

    def compared_with(self, previous_versions: DataFrame) -> DataFrame:
        """Return the current versions, with ``is_changed`` set unless ``previous_versions`` has the same level and dates."""
        join_keys = ["resident_id", "care_level", "effective_date", "end_date"]
        previous = previous_versions.selectExpr(
            *join_keys, "false AS is_changed"
        ).distinct()
        return skew_join(self.versions(), previous, join_keys, "left").fillna(
            {"is_changed": True}
        )


class ResidentDays:
    """The daily-grain fact table with natural keys, stored under ``root``.

    The daily rows are stored alongside the care spells they were exploded from. A merge diffs the spells,
    which have hundreds of times fewer rows, and explodes only the changes; it never reads existing daily rows.
    """

    def __init__(self, root: str, communities: DataFrame):
        self.spark = communities.sparkSession
        self._records = ResidentRecords(root, communities)
        self._spells = VersionStore(self.spark, f"{root}/spells")
        self._days = KeyedTable(self.spark, f"{root}/days", ["resident_id", "date"])

    def merge(
        self, raw_snapshots: DataFrame, raw_changes: DataFrame, period: Period
    ) -> DataFrame:
        """Merge the raw rows using the period's as-of date, and return the inserted, updated and deleted days."""
        self._records.absorb(raw_snapshots, raw_changes)
        current_snapshots = self._records.snapshots.read()
        stays = entities.stays(current_snapshots, period).drop("discharge_date")
        version = self._spells.begin()
        spells = entities.care_spells(
            stays,
            entities.care_versions(current_snapshots, self._records.changes.read()),
        )
        spells = write_table(spells, f"{version.path}/rows")
        self._spells.commit(version)

        # The daily table's commit records its spells version, so the two stay consistent if a merge fails partway.
        days = spans.explode_by_day(
            spread(self._changed_spans(spells), "resident_id", "first_date")
        )
        upserted = self._days.upsert(
            days.selectExpr("*", "action = 'deleted' AS is_deleted"),
            spells=version.number,
        )
        return upserted.select(
            "resident_id", "date", "action", "community_id", "care_level"
        )

    def days(self) -> DataFrame:
        return self._days.read().select(
            "resident_id", "date", "community_id", "care_level"
        )

    def _changed_spans(self, spells: DataFrame) -> DataFrame:
        commit_metadata = self._days.note
        if commit_metadata is None:
            return spells.selectExpr("*", "'inserted' AS action")
        previous_spells = self.spark.read.schema(spells.schema).parquet(
            f"{self._spells.numbered(commit_metadata['spells']).path}/rows"
        )
        return spans.diff_spans(previous_spells, spells, ["resident_id"]).selectExpr(
            "resident_id",
            "coalesce(after, before).community_id AS community_id",
            "coalesce(after, before).care_level AS care_level",
            "first_date",
            "last_date",
            "CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted' ELSE 'updated' END AS action",
        )
