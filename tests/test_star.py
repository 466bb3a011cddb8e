"""Test care history, resident-days and their derived views, using synthetic residents with known results."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hearthmart.layers.entities import NO_RECORDED_CHANGE_REASON, OPENING_BALANCE_REASON
from hearthmart.layers.gold import build_star
from hearthmart.layers.model import FeedModel
from tests.compare import assert_same_rows, rows


def june_date(day: int) -> date:
    return date(2025, 6, day)


def make_snapshot(
    resident_id: str,
    admit_day: int | None,
    discharge_day: int | None = None,
    month="2025_06",
    **overrides,
) -> dict:
    return {
        "resident_id": resident_id,
        "community_id": "C1",
        "admit_date": admit_day and str(june_date(admit_day)),
        "discharge_date": discharge_day and str(june_date(discharge_day)),
        "care_level": "IL",
        "source_file": f"resident_snapshots_{month}.csv",
        **overrides,
    }


def make_care_change(
    resident_id: str, day: int | None, previous_level: str | None, new_level: str
) -> dict:
    change_date = day and str(june_date(day))
    return {
        "resident_id": resident_id,
        "change_date": change_date,
        "previous_level": previous_level,
        "new_level": new_level,
    }


def make_acuity_snapshots(resident_id: str, **scores: int) -> list[dict]:
    months = {
        "january": "2025_01",
        "march": "2025_03",
        "april": "2025_04",
        "june": "2025_06",
    }
    return [
        make_snapshot(
            resident_id,
            None,
            month=months[month],
            acuity_score=str(score),
            care_level=None,
        )
        for month, score in scores.items()
    ]


@pytest.fixture(scope="module")
def model(spark, tables_of):
    data_dir = tables_of(
        resident_snapshots=[
            make_snapshot("a backfilled", 25),
            make_snapshot(
                "a backfilled", 1, 2, month="2024_01", ingested_at=datetime(2026, 1, 1)
            ),
            make_snapshot("b uncovered", 27, 29),
            make_snapshot("c unchanged", 30, 30),
            make_snapshot("d reversed", 20, 19),
            *make_acuity_snapshots("x 89 days", january=3, march=3, april=5),
            *make_acuity_snapshots("y 91 days", march=3, june=9),
        ],
        care_changes=[
            make_care_change("a backfilled", 28, "IL", "AL"),
            make_care_change("a backfilled", 28, "AL", "MC"),
            make_care_change("b uncovered", 29, None, "AL"),
            make_care_change("c unchanged", None, "IL", "MC"),
            make_care_change("e absent", 5, "IL", "Respite"),
        ],
        incidents=[
            {
                "incident_id": f"I{day}",
                "resident_id": resident_id,
                "community_id": "C2",
                "incident_date": str(june_date(day)),
            }
            for resident_id, day in [
                ("a backfilled", 28),
                ("a backfilled", 24),
                ("b uncovered", 27),
            ]
        ],
        unit_snapshots=[
            {"unit_id": unit_id, "community_id": "C1"} for unit_id in ("U1", "U2")
        ],
    )
    return FeedModel.from_parquet(spark, data_dir)


@pytest.fixture(scope="module")
def star(model):
    return build_star(
        model, ["dim_resident", "dim_resident_care_level", "fact_resident_day"]
    )


def test_care_level_versions_are_contiguous_and_backfilled_only_for_known_levels(star):
    assert_same_rows(
        star["dim_resident_care_level"].collect(),
        [
            (
                1,
                "a backfilled",
                "IL",
                june_date(25),
                june_date(28),
                False,
                OPENING_BALANCE_REASON,
            ),
            (2, "a backfilled", "AL", june_date(28), june_date(28), False, None),
            (3, "a backfilled", "MC", june_date(28), None, True, None),
            (4, "b uncovered", "AL", june_date(29), None, True, None),
            (
                5,
                "c unchanged",
                "IL",
                june_date(30),
                None,
                True,
                NO_RECORDED_CHANGE_REASON,
            ),
            (
                6,
                "d reversed",
                "IL",
                june_date(20),
                None,
                True,
                NO_RECORDED_CHANGE_REASON,
            ),
            (7, "e absent", None, june_date(5), None, True, None),
        ],
    )


def test_dim_resident_uses_latest_snapshot_month_and_care_change(star):
    resident_df = star["dim_resident"].filter("resident_key = 1")
    assert rows(resident_df, "resident_id", "admit_date", "care_level") == [
        ("a backfilled", june_date(25), "MC")
    ]


def test_fact_resident_day_references_effective_care_level_version(star):
    expected = [
        *((1, day, 1) for day in (25, 26, 27)),
        *((1, day, 3) for day in (28, 29, 30)),
        *[(2, 27, None), (2, 28, None), (2, 29, 4), (3, 30, 5)],
    ]
    assert_same_rows(
        rows(
            star["fact_resident_day"],
            "resident_key",
            "day(date)",
            "resident_care_level_key",
        ),
        expected,
    )
