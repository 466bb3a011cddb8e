"""Lease revenue, discounts against list rent and unbilled stays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.functions.arithmetic import percentage
from hearthmart.functions.dates import days_in_month
from hearthmart.functions.sql import exprs
from hearthmart.layers.entities import lease_spans
from hearthmart.layers.model import FeedModel
from hearthmart.operators import spans
from hearthmart.operators.asof import asof_join


def monthly_lease_revenue(model: FeedModel) -> DataFrame:
    """Compute revenue per community and month, prorating each lease's monthly rate by day."""
    leases = spans.clip_to_period(lease_spans(model.leases, model.period), model.period)
    agg_exprs = exprs(
        "count(*) AS active_leases",
        f"sum({spans.SPAN_DAYS_SQL}) AS lease_days",
        f"coalesce(sum(monthly_rate * {spans.SPAN_DAYS_SQL}), 0) / {days_in_month('month')} AS revenue",
        "count_if(monthly_rate IS NULL) AS unpriced_leases",
    )
    return spans.split_by_month(leases).groupBy("community_id", "month").agg(*agg_exprs)


def lease_rate_vs_list_rent(model: FeedModel) -> DataFrame:
    """Compute each lease's discount against its unit's list rent as of move-in. Negative values are premiums."""
    list_rents = model.unit_snapshots.filter("monthly_rent IS NOT NULL").selectExpr(
        "unit_id", "snapshot_date", "monthly_rent AS list_rent"
    )
    return asof_join(
        model.leases, list_rents, "unit_id", on="move_in_date", since="snapshot_date"
    ).selectExpr(
        "lease_id",
        "community_id",
        "monthly_rate",
        "snapshot_date",
        "list_rent",
        f"{percentage('list_rent - monthly_rate', 'list_rent')} AS discount_pct",
    )


def unleased_stays(model: FeedModel) -> DataFrame:
    """Return each contiguous range of nights in the period that went unbilled because the resident had no lease."""
    period = model.period
    stay_spans = model.stays.selectExpr(
        "resident_id",
        "community_id",
        "first_date AS first_night",
        "coalesce(date_sub(discharge_date, 1), last_date) AS last_night",
    )
    return (
        spans.find_gaps(
            lease_spans(model.leases, period), stay_spans, ["resident_id"], period
        )
        .selectExpr(
            "resident_id",
            "community_id",
            "greatest(first_date, first_night) AS unleased_from",
            "least(last_date, last_night) AS unleased_through",
        )
        .selectExpr("*", "datediff(unleased_through, unleased_from) + 1L AS nights")
        .filter("nights > 0")
    )
