"""Standard views and other analyses, computed directly from the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmart.analytics import (
    care,
    dashboard,
    identity,
    labor,
    occupancy,
    revenue,
    sales,
    views,
)
from hearthmart.layers.model import FeedModel
from hearthmart.sources.landed import Landed
from hearthmart.sources.storage import output_folder, write_table


def view_monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resident-days divided by available unit-days, per community and month."""
    return views.monthly_occupancy(FeedModel.from_parquet(spark, data_dir))


def view_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length of stay by care level for discharges in the last twelve months."""
    return views.length_of_stay(FeedModel.from_parquet(spark, data_dir))


def view_top_moveout_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's three most common move-out reasons in the last twelve months."""
    return views.top_moveout_reasons(FeedModel.from_parquet(spark, data_dir))


def view_labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labor cost per resident-day, by community and month."""
    return views.labor_cost(FeedModel.from_parquet(spark, data_dir))


def view_incident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents per 100 resident-days, by community and care level."""
    return views.incident_rate(FeedModel.from_parquet(spark, data_dir))


def view_acuity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residents whose acuity rose by two points or more within 90 days."""
    return views.acuity_alerts(FeedModel.from_parquet(spark, data_dir))


def community_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard table of monthly KPIs per community."""
    with output_folder(spark, output_dir, "community_scorecard") as folder:
        return write_table(
            dashboard.community_scorecard(FeedModel.from_parquet(spark, data_dir)),
            f"{folder}/rows",
        )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly occupancy and labor cost to the state, region and company levels."""
    return dashboard.region_rollup(FeedModel.from_parquet(spark, data_dir))


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's daily resident count by care level, with admissions and discharges."""
    return occupancy.daily_census(FeedModel.from_parquet(spark, data_dir))


def occupancy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare census-based, lease-based and month-end occupancy."""
    return occupancy.occupancy_reconciliation(FeedModel.from_parquet(spark, data_dir))


def unit_vacancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contiguous date range in which a unit had no lease."""
    return occupancy.unit_vacancy_spells(FeedModel.from_parquet(spark, data_dir))


def monthly_lease_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lease revenue prorated by day, per community and month."""
    return revenue.monthly_lease_revenue(FeedModel.from_parquet(spark, data_dir))


def lease_rate_vs_list_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lease's rate with its unit's list rent at move-in."""
    return revenue.lease_rate_vs_list_rent(FeedModel.from_parquet(spark, data_dir))


def unleased_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nights that residents spent in a community without a lease."""
    return revenue.unleased_stays(FeedModel.from_parquet(spark, data_dir))


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee-weeks over 40 hours, with their overtime cost."""
    return labor.weekly_overtime(FeedModel.from_parquet(spark, data_dir).shifts)


def labor_cost_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's labor cost at month-end close and as restated by late and corrected exports."""
    return labor.labor_cost_restatement(Landed.from_parquet(spark, data_dir))


def staff_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff joiners, leavers and the share of agency shifts, per community and month."""
    return labor.staff_turnover(FeedModel.from_parquet(spark, data_dir))


def approx_staff_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct staff counts at the community, region and company levels."""
    return labor.staff_headcount(FeedModel.from_parquet(spark, data_dir))


def approx_shift_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate shift cost quantiles by region, role and month."""
    return labor.shift_cost_quantiles(FeedModel.from_parquet(spark, data_dir))


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales funnel per community and lead source."""
    return sales.lead_funnel(FeedModel.from_parquet(spark, data_dir).leads)


def care_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly transitions between care levels."""
    return care.care_level_transitions(FeedModel.from_parquet(spark, data_dir))


def repeat_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return falls within 30 days of another fall by the same resident."""
    return care.repeat_falls(FeedModel.from_parquet(spark, data_dir))


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length-of-stay survival curve by care level, including ongoing (right-censored) stays."""
    return care.stay_survival_curve(FeedModel.from_parquet(spark, data_dir))


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions of people with a previous stay under a different resident ID."""
    return identity.readmissions(FeedModel.from_parquet(spark, data_dir))


def resident_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resident IDs that belong to the same person."""
    return identity.resident_identity_clusters(
        FeedModel.from_parquet(spark, data_dir).resident_profiles
    )
