"""Shared measures, defined once and reused across metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.functions.arithmetic import exact_sum, rounded_ratio
from hearthmart.functions.dates import Period, month_of
from hearthmart.functions.sql import exprs
from hearthmart.operators import spans

OCCUPANCY_COLUMNS = (
    "occupied_resident_days",
    "total_units",
    "days_in_month",
    f"{rounded_ratio('100 * occupied_resident_days', 'total_units * days_in_month', 1)} AS occupancy_rate_pct",
)
LABOR_COST_COLUMNS = (
    "CAST(labor_cost AS DOUBLE) AS total_labor_cost",
    "resident_days",
    f"{rounded_ratio('labor_cost', 'resident_days', 2)} AS labor_cost_per_resident_day",
)
INCIDENT_RATE_COLUMNS = (
    "incident_count",
    "resident_days",
    f"{rounded_ratio('100 * incident_count', 'resident_days', 2)} AS incidents_per_100_resident_days",
)
MOVEOUT_SHARE = (
    f"{rounded_ratio('100 * reason_count', 'total_moveouts', 1)} AS pct_of_moveouts"
)

ACUITY_INCREASE_THRESHOLD = 2
ACUITY_LOOKBACK_DAYS = 90


def monthly_resident_days(stays: DataFrame, period: Period | None = None) -> DataFrame:
    """Compute ``resident_days`` per community and month, clipped to the period if one is given."""
    stay_spans = stays.selectExpr("community_id", "first_date", "last_date")
    monthly_spans = spans.split_by_month(
        spans.clip_to_period(stay_spans, period) if period else stay_spans
    )
    return monthly_spans.groupBy("community_id", "month").agg(
        *exprs(f"sum({spans.SPAN_DAYS_SQL}) AS resident_days")
    )


def unit_counts(units: DataFrame) -> DataFrame:
    return units.groupBy("community_id").agg(*exprs("count(*) AS total_units"))


def monthly_labor_cost(shifts: DataFrame) -> DataFrame:
    """Compute the exact ``labor_cost`` of dated shifts per community and month; null if all costs are null."""
    shift_costs = shifts.selectExpr(
        "community_id", f"{month_of('shift_date')} AS month", "labor_cost"
    )
    monthly_costs = shift_costs.groupBy("community_id", "month").agg(
        *exprs(f"{exact_sum('labor_cost')} AS labor_cost")
    )
    return monthly_costs.filter("month IS NOT NULL")


def find_acuity_increases(readings: DataFrame) -> DataFrame:
    """Return readings at least ``ACUITY_INCREASE_THRESHOLD`` above the resident's rolling minimum.

    The minimum is taken over the ``ACUITY_LOOKBACK_DAYS`` days before each reading.
    """
    lookback_window = (
        "PARTITION BY resident_id ORDER BY unix_date(snapshot_date) "
        f"RANGE BETWEEN {ACUITY_LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING"
    )
    return (
        readings.selectExpr(
            "*",
            f"min(struct(acuity_score, snapshot_date)) OVER ({lookback_window}) AS lowest",
        )
        .selectExpr(
            "resident_id",
            "lowest.snapshot_date AS from_date",
            "lowest.acuity_score AS from_score",
            "snapshot_date AS to_date",
            "acuity_score AS to_score",
            "acuity_score - lowest.acuity_score AS score_increase",
        )
        .filter(f"score_increase >= {ACUITY_INCREASE_THRESHOLD}")
    )
