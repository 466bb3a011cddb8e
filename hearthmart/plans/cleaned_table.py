"""Incrementally update a cleaned table by upserting newly landed rows instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.feeds import INCIDENTS, LEASES, REVIEWS, SHIFTS, Feed
from hearthmart.functions.sql import comma_separated, union_all
from hearthmart.layers import cleaning
from hearthmart.operators.joins import skew_join
from hearthmart.operators.key_filter import split_duplicate_candidates
from hearthmart.sources.keyed_table import KeyedTable
from hearthmart.sources.landed import Landed

MERGEABLE_FEEDS = (INCIDENTS, LEASES, REVIEWS, SHIFTS)


def with_layer(
    latest_records: DataFrame, feed: Feed, communities: DataFrame
) -> DataFrame:
    """Cast and validate each ID's latest record, adding its target ``layer``: ``silver`` or ``rejects``."""
    validated = cleaning.validate_rows(
        latest_records, feed, Landed.from_frames(communities)
    )
    return validated.selectExpr(
        "* EXCEPT (is_dropped)", "if(is_dropped, 'rejects', 'silver') AS layer"
    )


class CleanedTable:
    """The latest version of every record in a feed, stored under ``root`` as either cleaned or quarantined.

    Rejected versions are stored too, so that a late-arriving older version can't restore a record.
    The result matches a full rebuild regardless of how the merges are ordered or batched.

    A full export has IDs in every hash bucket, so bucketing it would add a shuffle without pruning any reads.
    Multiple ``buckets`` only help when a merge has fewer IDs than there are buckets.
    """

    def __init__(self, root: str, feed: Feed, communities: DataFrame, buckets: int = 1):
        if feed not in MERGEABLE_FEEDS:
            raise ValueError(
                f"The newest row of an id doesn't simply win in {feed.name}"
            )
        self.feed = feed
        self.communities = communities
        self._table = KeyedTable(
            communities.sparkSession, root, [feed.id_column], buckets
        )
        self._values = f"struct({comma_separated(feed.columns[1:])})"

    def merge(self, raw_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert raw rows and return a change record for each ID that received a newer version.

        ``before`` and ``after`` hold the cleaned values, or null if that version is absent or rejected.
        """
        feed = self.feed
        table_exists = self._table.exists()
        recency = f"struct({comma_separated(cleaning.recency_columns(feed))})"
        existing_ids = [self._table.mentioned_keys()] if table_exists else []
        unique_rows, duplicate_candidates = split_duplicate_candidates(
            cleaning.select_raw_columns(raw_df, feed), [feed.id_column], *existing_ids
        )
        incoming = cleaning.get_latest_records(duplicate_candidates, feed).drop(
            "copies"
        )
        if table_exists:
            existing = self._table.read(keys=duplicate_candidates).selectExpr(
                feed.id_column,
                f"{recency} AS held_recency",
                f"{self._cleaned_values} AS before",
            )
            joined = skew_join(
                incoming, existing.hint("merge"), [feed.id_column], "left"
            )
            newer_rows = joined.filter(f"({recency} <= held_recency) IS NOT TRUE")
            upserts = with_layer(
                union_all([newer_rows.drop("held_recency"), unique_rows]),
                feed,
                self.communities,
            )
        else:
            upserts = with_layer(
                incoming.unionByName(unique_rows), feed, self.communities
            )
            upserts = upserts.selectExpr(
                "*", f"if(false, {self._values}, NULL) AS before"
            )
        written = self._table.upsert(upserts, batch_id)
        return written.selectExpr(
            feed.id_column, "before", f"{self._cleaned_values} AS after"
        )

    def cleaned(self) -> DataFrame:
        return (
            self._table.read()
            .filter("layer = 'silver'")
            .selectExpr(*self.feed.columns, "source_file")
        )

    def quarantined(self) -> DataFrame:
        return self._table.read().filter("layer = 'rejects'").drop("layer", "before")

    def audit(self, changes: DataFrame) -> DataFrame:
        """Given the last merge's ``changes``, return every record present before or after it, with its ``action``."""
        id_column = self.feed.id_column
        action = """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted'
                         WHEN before = after THEN 'unchanged' ELSE 'updated' END AS action"""
        touched = (
            changes.selectExpr(id_column, action, "coalesce(after, before) AS record")
            .filter("record IS NOT NULL")
            .selectExpr(id_column, "action", "record.*")
        )
        untouched = self._table.untouched().filter("layer = 'silver'")
        return touched.unionByName(
            untouched.selectExpr("'unchanged' AS action", *self.feed.columns)
        )

    @property
    def _cleaned_values(self) -> str:
        return f"if(layer = 'silver', {self._values}, NULL)"
