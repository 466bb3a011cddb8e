"""Monthly aggregate tables for the executive dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.analytics import measures
from hearthmart.analytics.revenue import monthly_lease_revenue
from hearthmart.functions.arithmetic import percentage, total
from hearthmart.functions.dates import days_in_month, month_of
from hearthmart.functions.sql import exprs, union_all
from hearthmart.layers.model import FeedModel, Model


def community_scorecard(model: FeedModel) -> DataFrame:
    """Aggregate occupancy, revenue, labor, incidents, sales and ratings per community and month with residents.

    The inputs are unioned and aggregated once to avoid a separate join for each.
    """

    def select_measure_with_month(
        df: DataFrame, date_col: str, measure_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            "community_id", f"{month_of(date_col)} AS month", measure_expr
        )

    measure_dfs = [
        measures.monthly_resident_days(model.stays, model.period),
        monthly_lease_revenue(model).select("community_id", "month", "revenue"),
        select_measure_with_month(model.shifts, "shift_date", "labor_cost"),
        select_measure_with_month(model.incidents, "incident_date", "true AS incident"),
        select_measure_with_month(model.leases, "move_out_date", "true AS move_out"),
        select_measure_with_month(model.leads, "created_date", "true AS new_lead"),
        select_measure_with_month(model.reviews, "review_date", "rating"),
    ]
    agg_exprs = exprs(
        "sum(resident_days) AS resident_days",
        "coalesce(sum(revenue), 0) AS revenue",
        f"{total('labor_cost')} AS labor_cost",
        "count(incident) AS incidents",
        "count(move_out) AS move_outs",
        "count(new_lead) AS new_leads",
        "avg(rating) AS avg_rating",
    )
    unit_days = f"total_units * {days_in_month('month')}"
    return (
        union_all(measure_dfs)
        .groupBy("community_id", "month")
        .agg(*agg_exprs)
        .filter("resident_days > 0")
        .join(measures.unit_counts(model.units), "community_id", "left")
        .selectExpr(
            "community_id",
            "month",
            "resident_days",
            "coalesce(total_units, 0) AS total_units",
            f"{percentage('resident_days', unit_days)} AS occupancy_pct",
            "revenue",
            "labor_cost",
            "incidents",
            "move_outs",
            "new_leads",
            "avg_rating",
        )
    )


def region_rollup(model: Model) -> DataFrame:
    """Roll up monthly occupancy and labor cost to state, region and company level, using ratios of sums."""
    community_months = (
        measures.monthly_resident_days(model.stays, model.period)
        .join(measures.unit_counts(model.units), "community_id")
        .join(model.communities, "community_id")
        .join(
            measures.monthly_labor_cost(model.shifts), ["community_id", "month"], "left"
        )
    )
    agg_exprs = exprs(
        "elt(1 + grouping(state) + grouping(region), 'state', 'region', 'company') AS level",
        "count(*) AS communities",
        "sum(resident_days) AS resident_days",
        "sum(unit_days) AS unit_days",
        f"{total('labor_cost')} AS labor_cost",
    )
    grain = ("month", "region", "state")
    return (
        community_months.selectExpr(
            "*", f"total_units * {days_in_month('month')} AS unit_days"
        )
        .groupingSets([grain, grain[:2], grain[:1]], *grain)
        .agg(*agg_exprs)
        .selectExpr(
            "level",
            "region",
            "state",
            "month",
            "communities",
            "resident_days",
            "unit_days",
            "labor_cost",
            f"{percentage('resident_days', 'unit_days')} AS occupancy_pct",
            "labor_cost / resident_days AS labor_cost_per_resident_day",
        )
    )
