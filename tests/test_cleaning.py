"""Edge case tests for the silver-layer cleaning rules. All rows are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from hearthmart import feeds
from hearthmart.layers.silver import Silver
from hearthmart.queries import tables
from hearthmart.sources.landed import Landed
from hearthmart.sources.storage import VersionStore
from tests.compare import assert_same_rows, rows

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)
RATES = "{'RN': 40}"


def make_resident(
    resident_id: str, acuity_score: str | None = "5", community_id: str = "C1", **fields
) -> dict:
    return {
        "resident_id": resident_id,
        "community_id": community_id,
        "acuity_score": acuity_score,
        **fields,
    }


TABLES = {
    "resident_snapshots": [
        make_resident(
            "spelt twice",
            admit_date="2025-03-04",
            care_level="AL",
            first_name="Old",
            ingested_at=EARLY,
        ),
        make_resident(
            "spelt twice",
            "5.0",
            admit_date="3/4/2025",
            care_level=" assisted",
            first_name="New",
        ),
        make_resident("no score", None),
        make_resident("two bad scores", "0"),
        make_resident("two bad scores", "11"),
        make_resident("leaves later", discharge_date="2025-07-01"),
        make_resident("leaves today", discharge_date="2025-06-30"),
        make_resident("all wrong", "x", "C9", discharge_date="2030-01-01"),
    ],
    "leases": [
        {
            "lease_id": "reopened",
            "community_id": "C1",
            "move_out_date": "2025-01-05",
            "ingested_at": EARLY,
        },
        {
            "lease_id": "reopened",
            "community_id": "C1",
            "ingested_at": LATE,
            "source_file": "leases_2024_01.csv",
        },
        {"lease_id": "moved away", "community_id": "C1", "ingested_at": EARLY},
        {"lease_id": "moved away", "community_id": None, "ingested_at": LATE},
        {"lease_id": "tied", "community_id": "C1", "monthly_rate": "900"},
        {"lease_id": "tied", "community_id": "C1", "monthly_rate": "1000"},
    ],
    "shifts": [
        {
            "shift_id": "sound",
            "community_id": "C1",
            "role": "RN",
            "hourly_rate": RATES,
            "hours_worked": "junk",
        },
        {
            "shift_id": "bare rate",
            "community_id": "C1",
            "role": "RN",
            "hourly_rate": "40",
        },
        {
            "shift_id": "both wrong",
            "community_id": "C9",
            "role": "LPN",
            "hourly_rate": RATES,
        },
    ],
    "leads": [
        *[{"lead_id": "repeated", "community_id": "C1"}] * 2,
        {"lead_id": "shared", "community_id": "C1"},
        {"lead_id": "shared", "community_id": "C9"},
        {"lead_id": "lost", "community_id": "C9"},
        {"lead_id": "single", "community_id": "C2"},
    ],
}


@pytest.fixture(scope="module", params=["on demand", "written"])
def silver(request, spark, tables_of, tmp_path_factory):
    layer = Silver(Landed.from_parquet(spark, tables_of(**TABLES)))
    return (
        layer.write(str(tmp_path_factory.mktemp("silver")))
        if request.param == "written"
        else layer
    )


def test_nulls_invalid_fields_without_dropping_resident(silver):
    actual = rows(
        silver.table(feeds.RESIDENT_SNAPSHOTS),
        "resident_id",
        "first_name",
        "acuity_score",
        "discharge_date",
    )
    assert_same_rows(
        actual,
        [
            ("spelt twice", "New", 5, None),
            ("no score", None, None, None),
            *[("two bad scores", None, None, None)] * 2,
            ("leaves later", None, 5, None),
            ("leaves today", None, 5, date(2025, 6, 30)),
        ],
    )


def test_quarantines_flagged_residents_with_original_values_and_first_reason(silver):
    columns = (
        "resident_id",
        "reject_reason",
        "acuity_score",
        "raw_acuity_score",
        "discharge_date",
    )
    assert_same_rows(
        rows(silver.rejects(feeds.RESIDENT_SNAPSHOTS), *columns),
        [
            ("no score", "acuity_score_out_of_range", None, None, None),
            ("two bad scores", "acuity_score_out_of_range", 0, "0", None),
            ("two bad scores", "acuity_score_out_of_range", 11, "11", None),
            ("leaves later", "future_dated_discharge", 5, "5", date(2025, 7, 1)),
            ("all wrong", "acuity_score_out_of_range", None, "x", date(2030, 1, 1)),
        ],
    )


def test_history_keeps_all_snapshots_with_known_community(silver):
    assert silver.history().count() == len(TABLES["resident_snapshots"]) - 1


def test_deduplication_keeps_latest_ingested_row_and_breaks_ties_on_raw_text(silver):
    actual = rows(
        silver.table(feeds.LEASES), "lease_id", "move_out_date", "monthly_rate"
    )
    assert_same_rows(actual, [("reopened", None, None), ("tied", None, 900)])
    assert rows(silver.rejects(feeds.LEASES), "lease_id", "reject_reason") == [
        ("moved away", "unknown_community_id")
    ]


def test_shifts_require_community_and_rate_but_not_hours(silver):
    assert rows(
        silver.table(feeds.SHIFTS), "shift_id", "hours_worked", "hourly_rate"
    ) == [("sound", None, 40.0)]
    expected_reasons = {
        "bare rate": "unresolvable_hourly_rate",
        "both wrong": "unknown_community_id",
    }
    assert (
        dict(rows(silver.rejects(feeds.SHIFTS), "shift_id", "reject_reason"))
        == expected_reasons
    )


def test_rejects_all_rows_with_duplicate_lead_id(silver):
    assert rows(silver.table(feeds.LEADS), "lead_id") == [("single",)]
    duplicates = [
        (lead_id, "duplicate_lead_id_conflicting_data")
        for lead_id in ("repeated", "shared") * 2
    ]
    rejected = rows(silver.rejects(feeds.LEADS), "lead_id", "reject_reason")
    assert_same_rows(rejected, [*duplicates, ("lost", "unknown_community_id")])


def test_run_without_rejects_replaces_previous_rejects(spark, tables_of, tmp_path):
    for input_tables, expected_count in ((TABLES, 5), ({}, 0)):
        tables.quarantine_rejects(spark, tables_of(**input_tables), str(tmp_path))
        latest_version = VersionStore(spark, str(tmp_path / "rejects")).latest()
        assert (
            spark.read.parquet(f"{latest_version.path}/leads").count() == expected_count
        )


def test_row_counts_reconcile_for_populated_and_empty_feeds(silver):
    counts_by_feed = {
        feed: tuple(counts) for feed, *counts in silver.row_accounts().collect()
    }
    assert len(counts_by_feed) == len(feeds.FEEDS)
    assert counts_by_feed["resident_snapshots"] == (8, 6, 1, 1, 5)
    assert counts_by_feed["leases"] == (6, 2, 3, 1, 1)
    assert counts_by_feed["leads"] == (6, 1, 0, 5, 5)
    assert counts_by_feed["reviews"] == (0, 0, 0, 0, 0)
