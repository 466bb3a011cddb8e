"""Serve report requests, either in bulk from a table or individually."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from hearthmart.layers.model import Model
from hearthmart.operators.sizing import spread
from hearthmart.reports.facts import ScopedFacts
from hearthmart.reports.figures import REPORTS
from hearthmart.reports.scope import resolve_scopes
from hearthmart.sources.landed import INPUT_SCHEMAS
from hearthmart.sources.storage import create_small_df


@dataclass(frozen=True)
class Caller:
    """The caller's identity claims. The application serving the reports must verify them first."""

    role: str | None
    region: str | None = None
    community_id: str | None = None


class AccessDenied(PermissionError):
    """Raised when a request exceeds the access granted by the caller's role. ``decision`` holds the reason."""

    def __init__(self, decision: str):
        super().__init__(f"Report request refused: {decision}")
        self.decision = decision


def answer_requests(model: Model, requests: DataFrame, report: str) -> DataFrame:
    """Run ``report`` for all matching requests. Denied requests produce no rows."""
    report_requests = spread(requests.filter(requests.report == report), "request_id")
    return _run_report(
        model, report, resolve_scopes(report_requests, model.communities)
    )


def answer_request(
    model: Model,
    report: str,
    caller: Caller,
    *,
    community_id: str | None = None,
    region: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    period_date: date | None = None,
) -> DataFrame:
    """Return one request's report sorted for display, or raise ``AccessDenied`` before reading any facts."""
    if report not in REPORTS:
        raise ValueError(f"Unknown report {report!r}; choose from {', '.join(REPORTS)}")
    request = {
        "request_id": 0,
        "caller_role": caller.role,
        "caller_region": caller.region,
        "caller_community_id": caller.community_id,
        "community_id": community_id,
        "region": region,
        "start_date": start_date and start_date.isoformat(),
        "end_date": end_date and end_date.isoformat(),
        "period_date": period_date and period_date.isoformat(),
    }
    scope = resolve_scopes(
        create_small_df(model.spark, [request], INPUT_SCHEMAS["report_requests"]),
        model.communities,
    )
    decision = scope.first().decision
    if decision != "allowed":
        raise AccessDenied(decision)
    result = _run_report(model, report, scope).drop("request_id")
    if report == "moveout_reasons":
        return result.orderBy(
            "community_id", result.reason_count.desc(), "move_out_reason"
        )
    return result.orderBy(
        *(column for column in ("community_id", "month") if column in result.columns)
    )


def _run_report(model: Model, report: str, scopes: DataFrame) -> DataFrame:
    authorized_scopes = scopes.filter("community_id IS NOT NULL")
    return REPORTS[report](ScopedFacts(model, authorized_scopes), authorized_scopes)
