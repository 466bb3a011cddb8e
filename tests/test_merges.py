"""Tests that incremental merges match a full rebuild and report changes accurately."""

from __future__ import annotations

import re

import pytest

from hearthmart.feeds import CARE_CHANGES, LEADS, RESIDENT_SNAPSHOTS, SHIFTS
from hearthmart.plans.cleaned_table import CleanedTable
from hearthmart.plans.resident_merges import CareHistory, ResidentDays
from hearthmart.sources.landed import Landed
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    query_reference,
    rows,
)

CARE_LEVEL_VERSIONS_SQL = """SELECT resident_id, row_number() OVER (PARTITION BY resident_id ORDER BY resident_care_level_key),
                     care_level, effective_date, end_date, is_current FROM result"""
RESIDENT_DAYS_SQL = "SELECT resident_id, date, community_id, care_level FROM result"
RESIDENT_FEEDS = (RESIDENT_SNAPSHOTS, CARE_CHANGES)
# Merge the newer rows first so that every subsequent merge handles late-arriving data.
OUT_OF_ORDER_BATCH_FILTERS = (
    "ingested_at >= '2024-10-01'",
    "ingested_at < '2024-10-01'",
)


@pytest.fixture(scope="module")
def landed(spark, messy_dir):
    return Landed.from_parquet(spark, messy_dir)


def filter_resident_rows(dataset: dict, predicate) -> dict:
    return {
        feed.name: [row for row in dataset[feed.name] if predicate(row)]
        for feed in RESIDENT_FEEDS
    }


def test_shift_merge_matches_rebuild_and_is_idempotent(landed, messy_dir, tmp_path):
    table = CleanedTable(str(tmp_path), SHIFTS, landed.communities)
    for batch_filter in OUT_OF_ORDER_BATCH_FILTERS:
        table.merge(landed.rows(SHIFTS).filter(batch_filter))
    assert table.merge(landed.rows(SHIFTS)).isEmpty()
    assert_matches_reference(table.cleaned(), messy_dir, "silver_shifts")
    query = "SELECT record_id, reject_reason FROM result WHERE feed = 'shifts'"
    expected_rejects = query_reference(messy_dir, "quarantine_rejects", query)
    assert_same_rows(
        rows(table.quarantined(), "shift_id", "reject_reason"), expected_rejects
    )


def test_leads_do_not_support_latest_version_merge(landed, tmp_path):
    with pytest.raises(ValueError, match="leads"):
        CleanedTable(str(tmp_path), LEADS, landed.communities)


def test_care_history_handles_late_arriving_and_replayed_rows(
    landed, messy_dir, tmp_path
):
    history = CareHistory(str(tmp_path), landed.communities)
    for batch_filter in (*OUT_OF_ORDER_BATCH_FILTERS, OUT_OF_ORDER_BATCH_FILTERS[0]):
        history.merge(
            *(landed.rows(feed).filter(batch_filter) for feed in RESIDENT_FEEDS)
        )
    merged_rows = history.versions().drop("change_reason").collect()
    assert_same_rows(
        merged_rows,
        query_reference(messy_dir, "dim_resident_care_level", CARE_LEVEL_VERSIONS_SQL),
    )


def test_resident_days_merge_matches_rebuild_and_is_idempotent(
    landed, messy_dir, tmp_path
):
    table = ResidentDays(str(tmp_path), landed.communities)
    for batch_filter in (*OUT_OF_ORDER_BATCH_FILTERS, OUT_OF_ORDER_BATCH_FILTERS[0]):
        changes_df = table.merge(
            *(landed.rows(feed).filter(batch_filter) for feed in RESIDENT_FEEDS),
            landed.period,
        )
    assert changes_df.isEmpty()
    assert_same_rows(
        table.days().collect(),
        query_reference(messy_dir, "resident_days", RESIDENT_DAYS_SQL),
    )
