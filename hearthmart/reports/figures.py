"""The five reports, each computed for any number of scoped requests in a single pass over its facts.

``scopes`` has one row per ``request_id`` and ``community_id`` with the request's date parameters.
Facts are pre-aggregated to daily totals per community, so the cost scales with the sum of the fact
and request counts rather than their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.analytics import measures
from hearthmart.functions.arithmetic import exact_sum, rounded_ratio
from hearthmart.functions.dates import days_in_month, month_of
from hearthmart.functions.sql import exprs, union_all
from hearthmart.operators import spans
from hearthmart.operators.joins import skew_join
from hearthmart.operators.range_totals import (
    compute_monthly_range_totals,
    compute_range_totals,
)
from hearthmart.reports.facts import ScopedFacts

_COMMUNITY_KEY = ["community_id"]


def _resident_days(facts: ScopedFacts) -> DataFrame:
    return facts.stays.selectExpr(
        "community_id", "first_date", "last_date", "1L AS resident_days"
    )


def _single_day_bounds(date_col: str) -> tuple[str, str]:
    """Return the ``first_date`` and ``last_date`` expressions for a single-day span."""
    return f"{date_col} AS first_date", f"{date_col} AS last_date"


def occupancy(facts: ScopedFacts, scopes: DataFrame) -> DataFrame:
    """Compute monthly occupancy. The date range limits resident-days but does not reduce ``days_in_month``."""
    census = spans.clip_to_period(_resident_days(facts), facts.model.period)
    scopes_with_units = skew_join(
        scopes, measures.unit_counts(facts.units), _COMMUNITY_KEY
    )
    return (
        compute_monthly_range_totals(
            scopes_with_units, census, _COMMUNITY_KEY, ["resident_days"]
        )
        .filter("resident_days > 0")
        .selectExpr(
            "*",
            "resident_days AS occupied_resident_days",
            f"{days_in_month('month')} AS days_in_month",
        )
        .selectExpr("request_id", "community_id", "month", *measures.OCCUPANCY_COLUMNS)
    )


def labor_cost(facts: ScopedFacts, scopes: DataFrame) -> DataFrame:
    """Compute labor cost per resident-day for each month with both shifts and residents in the date range."""
    daily_labor = (
        facts.shifts.filter("shift_date IS NOT NULL")
        .groupBy("community_id", *exprs(*_single_day_bounds("shift_date")))
        .agg(
            *exprs(
                "count(*) AS shifts",
                "count(labor_cost) AS costed_shifts",
                f"{exact_sum('labor_cost')} AS cost",
            )
        )
    )
    metric_spans = union_all([daily_labor, _resident_days(facts)])
    return (
        compute_monthly_range_totals(
            scopes,
            metric_spans,
            _COMMUNITY_KEY,
            ["shifts", "costed_shifts", "cost", "resident_days"],
        )
        .filter("shifts > 0 AND resident_days > 0")
        .selectExpr("*", "if(costed_shifts > 0, cost, NULL) AS labor_cost")
        .selectExpr("request_id", "community_id", "month", *measures.LABOR_COST_COLUMNS)
    )


def incidents(facts: ScopedFacts, scopes: DataFrame) -> DataFrame:
    """Compute incidents per 100 resident-days, attributing each to the resident's community on the incident date."""
    stay_incidents = (
        skew_join(
            facts.incidents.select("resident_id", "incident_date"),
            facts.stays,
            ["resident_id"],
        )
        .filter("incident_date BETWEEN first_date AND last_date")
        .selectExpr(
            "community_id", *_single_day_bounds("incident_date"), "1L AS incident_count"
        )
    )
    metric_spans = union_all([_resident_days(facts), stay_incidents])
    return (
        compute_range_totals(
            scopes, metric_spans, _COMMUNITY_KEY, ["resident_days", "incident_count"]
        )
        .filter("resident_days > 0")
        .selectExpr("request_id", "community_id", *measures.INCIDENT_RATE_COLUMNS)
    )


def reviews(facts: ScopedFacts, scopes: DataFrame) -> DataFrame:
    """Compute review count, mean rating and response rate. Only requests with no date bounds include undated reviews."""
    metrics = {
        "review_count": "1L",
        "stars": "rating",
        "rated": "bigint(rating IS NOT NULL)",
        "answered": "bigint(has_response)",
    }
    metric_spans = facts.reviews.selectExpr(
        "community_id",
        *_single_day_bounds("review_date"),
        *(f"{expr} AS {name}" for name, expr in metrics.items()),
    )
    is_unbounded = "start_date IS NULL AND end_date IS NULL"
    all_time_totals = metric_spans.groupBy("community_id").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in metrics))
    )
    dated_spans = metric_spans.filter("first_date IS NOT NULL")
    return (
        compute_range_totals(
            scopes.filter(f"NOT ({is_unbounded})"),
            dated_spans,
            _COMMUNITY_KEY,
            list(metrics),
        )
        .unionByName(
            skew_join(scopes.filter(is_unbounded), all_time_totals, _COMMUNITY_KEY)
        )
        .filter("review_count > 0")
        .selectExpr(
            "request_id",
            "community_id",
            "review_count",
            f"{rounded_ratio('stars', 'nullif(rated, 0)', 2)} AS avg_rating",
            f"{rounded_ratio('100 * answered', 'review_count', 1)} AS response_rate_pct",
        )
    )


def moveout_reasons(facts: ScopedFacts, scopes: DataFrame) -> DataFrame:
    """Count move-outs by reason for the twelve months up to ``period_date`` (default: the latest company-wide move-out).

    Each move-out becomes a span covering the following year, so a request only needs a point-in-time lookup.
    """
    one_year_later = "add_months(move_out_date, 12)"
    # The twelve-month window ending on 29 February starts on 28 February.
    last_date_sql = f"date_add({one_year_later}, int(add_months(date_add({one_year_later}, 1), -12) <= move_out_date)) AS last_date"
    moveouts = facts.leases.filter("move_out_date IS NOT NULL").selectExpr(
        "community_id",
        "move_out_reason",
        "move_out_date AS first_date",
        last_date_sql,
        "1L AS reason_count",
    )
    counts = spans.sum_overlapping_spans(
        moveouts, ["community_id", "move_out_reason"], ["reason_count"]
    )
    as_of_dates = scopes.select(
        "request_id",
        "community_id",
        F.coalesce("period_date", facts.last_moveout).alias("day"),
    )
    as_of_dates = as_of_dates.selectExpr("*", f"{month_of('day')} AS month")
    return (
        skew_join(
            as_of_dates,
            spans.split_by_month(counts.filter("reason_count > 0")),
            ["community_id", "month"],
        )
        .filter("day BETWEEN first_date AND last_date")
        .selectExpr(
            "*",
            "sum(reason_count) OVER (PARTITION BY request_id, community_id) AS total_moveouts",
        )
        .selectExpr(
            "request_id",
            "community_id",
            "move_out_reason",
            "reason_count",
            measures.MOVEOUT_SHARE,
        )
    )


REPORTS = {
    "occupancy": occupancy,
    "moveout_reasons": moveout_reasons,
    "incidents": incidents,
    "labor_cost": labor_cost,
    "reviews": reviews,
}
