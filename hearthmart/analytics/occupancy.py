"""Resident census, occupancy and unit vacancy metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.analytics import measures
from hearthmart.functions.arithmetic import percentage
from hearthmart.functions.dates import days_in_month
from hearthmart.functions.parsing import CARE_LEVELS
from hearthmart.functions.sql import exprs, inline_rows, union_all
from hearthmart.layers.entities import lease_spans
from hearthmart.layers.model import FeedModel
from hearthmart.operators import spans


def daily_census(model: FeedModel) -> DataFrame:
    """Count residents by care level, admissions and discharges for each community and day of the period.

    Residents are included in the census on their discharge date.
    """
    level_cols = {
        f"{level.lower()}_count": level for level in (*CARE_LEVELS, "unknown")
    }
    count_cols = level_cols | {"admissions": "admission", "discharges": "discharge"}
    care_spans = model.care_spells.selectExpr(
        "community_id",
        "coalesce(care_level, 'unknown') AS kind",
        "first_date",
        "last_date",
    )
    stay_events = model.stays.selectExpr(
        "community_id",
        inline_rows(
            "'admission' AS kind, first_date, first_date AS last_date",
            "'discharge' AS kind, discharge_date AS first_date, discharge_date AS last_date",
        ),
    )
    full_period_spans = spans.with_period_bounds(
        model.resident_profiles.select("community_id"), model.period
    )
    span_counts = spans.clip_to_period(
        union_all([care_spans, stay_events, full_period_spans]), model.period
    ).selectExpr(
        "*",
        *(f"bigint(kind <=> '{kind}') AS {name}" for name, kind in count_cols.items()),
    )
    return spans.explode_by_day(
        spans.sum_overlapping_spans(span_counts, ["community_id"], list(count_cols))
    ).selectExpr(
        "community_id", "date", f"{' + '.join(level_cols)} AS census", *count_cols
    )


def occupancy_reconciliation(model: FeedModel) -> DataFrame:
    """Compute monthly occupancy by three definitions: resident census, units leased, and units leased at month end."""
    period = model.period
    leases = spans.clip_to_period(lease_spans(model.leases, period), period)
    leased_unit_spans = spans.remove_overlaps(leases, ["unit_id"]).join(
        model.units.select("unit_id", "community_id"), "unit_id"
    )
    measure_dfs = [
        spans.split_by_month(
            spans.with_period_bounds(measures.unit_counts(model.units), period)
        ),
        measures.monthly_resident_days(model.stays, period),
        spans.split_by_month(leased_unit_spans).selectExpr(
            "community_id",
            "month",
            f"{spans.SPAN_DAYS_SQL} AS leased_unit_days",
            "bigint(last_date = last_day(month)) AS month_end_units",
        ),
    ]
    count_cols = ("total_units", "resident_days", "leased_unit_days", "month_end_units")
    unit_days = f"total_units * {days_in_month('month')}"
    return (
        union_all(measure_dfs)
        .groupBy("community_id", "month")
        .agg(*exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols)))
        .filter("total_units > 0")
        .selectExpr(
            "*",
            f"{percentage('resident_days', unit_days)} AS census_pct",
            f"{percentage('leased_unit_days', unit_days)} AS leased_pct",
            f"{percentage('month_end_units', 'total_units')} AS month_end_pct",
        )
    )


def unit_vacancy_spells(model: FeedModel) -> DataFrame:
    """Return each contiguous date range in the period during which a unit had no lease."""
    period = model.period
    return spans.find_gaps(
        lease_spans(model.leases, period), model.units, ["unit_id"], period
    ).selectExpr(
        "unit_id",
        "community_id",
        "first_date AS vacant_from",
        "last_date AS vacant_through",
        f"{spans.SPAN_DAYS_SQL} AS vacant_days",
        f"last_date = {period.as_of_sql} AS still_vacant",
    )
