"""Test report access control and single requests against the standard views."""

from __future__ import annotations

from datetime import date

import pytest
from hearthmart.layers.model import FeedModel
from hearthmart.reports.figures import REPORTS
from hearthmart.reports.service import AccessDenied, Caller, answer_request
from tests.compare import assert_same_rows, query_reference, rows
from tests.made_up import COMMUNITIES

ADMIN_CALLER = Caller("corporate_admin")
NORTH_DIRECTOR_CALLER = Caller("regional_director", region="North")
C1_DIRECTOR_CALLER = Caller("community_executive_director", community_id="C1")


@pytest.fixture(scope="module")
def reviewed(spark, tables_of):
    """Return a model with one dated review per community, plus an undated review for C1."""
    dated_reviews = [
        {
            "review_id": c["community_id"],
            "review_date": "2025-01-15",
            "rating": "4",
            **c,
        }
        for c in COMMUNITIES
    ]
    undated_review = {
        "review_id": "undated",
        "community_id": "C1",
        "response_text": " ",
    }
    return FeedModel.from_parquet(
        spark, tables_of(reviews=[*dated_reviews, undated_review])
    )


@pytest.mark.parametrize(
    ("caller", "asked", "visible"),
    [
        (ADMIN_CALLER, {}, {"C1", "C2", "C3", "C10", "Ç5"}),
        (ADMIN_CALLER, {"region": "Mars"}, set()),
        (NORTH_DIRECTOR_CALLER, {"community_id": "", "region": ""}, {"C1", "C2"}),
        (NORTH_DIRECTOR_CALLER, {"community_id": "C2", "region": "South"}, {"C2"}),
        (Caller("regional_director"), {}, set()),
        (C1_DIRECTOR_CALLER, {"region": "North"}, {"C1"}),
    ],
)
def test_returns_only_communities_both_authorized_and_requested(
    reviewed, caller, asked, visible
):
    assert {
        row.community_id
        for row in answer_request(reviewed, "reviews", caller, **asked).collect()
    } == visible


@pytest.mark.parametrize(
    ("caller", "asked", "decision"),
    [
        (Caller(None), {}, "denied_role"),
        (
            Caller("Corporate_Admin", "North", "C1"),
            {"community_id": "C1"},
            "denied_role",
        ),
        (NORTH_DIRECTOR_CALLER, {"community_id": "C3"}, "denied_community"),
        (NORTH_DIRECTOR_CALLER, {"region": "South"}, "denied_region"),
        (C1_DIRECTOR_CALLER, {"community_id": "C2"}, "denied_community"),
        # Simulated SQL injection attempt.
        (C1_DIRECTOR_CALLER, {"community_id": "C1' OR '1' = '1"}, "denied_community"),
        (C1_DIRECTOR_CALLER, {"region": "South"}, "denied_region"),
    ],
)
def test_unauthorized_request_raises_access_denied(reviewed, caller, asked, decision):
    with pytest.raises(AccessDenied) as exc_info:
        answer_request(reviewed, "occupancy", caller, **asked)
    assert exc_info.value.decision == decision


def test_undated_reviews_are_included_only_without_date_filters(reviewed):
    assert rows(answer_request(reviewed, "reviews", C1_DIRECTOR_CALLER)) == [
        ("C1", 2, 4.0, 50.0)
    ]
    assert rows(
        answer_request(
            reviewed, "reviews", C1_DIRECTOR_CALLER, end_date=date(2025, 1, 15)
        )
    ) == [("C1", 1, 4.0, 0.0)]


@pytest.mark.parametrize("report", REPORTS)
def test_single_request_matches_batch_reference(spark, mess, tables_of, report):
    dates = {
        "start_date": date(2024, 2, 29),
        "end_date": date(2025, 2, 10),
        "period_date": date(2025, 2, 28),
    }
    request = {
        "request_id": 1,
        "report": report,
        "caller_role": NORTH_DIRECTOR_CALLER.role,
        "caller_region": NORTH_DIRECTOR_CALLER.region,
        **dates,
    }
    data_dir = tables_of(**mess | {"report_requests": [request]})
    expected = query_reference(
        data_dir, f"report_{report}", "SELECT * EXCLUDE (request_id) FROM result"
    )
    assert expected
    result_df = answer_request(
        FeedModel.from_parquet(spark, data_dir), report, NORTH_DIRECTOR_CALLER, **dates
    )
    assert_same_rows(result_df.collect(), expected)
