"""Overtime, labor cost restatements, turnover, and approximate headcounts and shift cost quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.feeds import SHIFTS
from hearthmart.functions.arithmetic import (
    HIGH_PRECISION_DECIMAL_TYPE,
    distinct_sketch,
    to_decimal,
    percentage,
    total,
)
from hearthmart.functions.dates import week_start, month_of
from hearthmart.functions.sql import exprs, inline_rows, text_literal, union_all
from hearthmart.layers import cleaning
from hearthmart.layers.model import FeedModel
from hearthmart.operators.key_filter import split_duplicate_candidates
from hearthmart.operators.newest import newest
from hearthmart.operators.ordering import with_preceding_aggregate
from hearthmart.operators.sizing import broadcast_if_small, with_bounded_task_size
from hearthmart.sources.landed import Landed

# All agency staff share this employee ID.
AGENCY_ID = "E0000000000"
REGULAR_HOURS = 40
# Month-end close occurs at the start of this day of the following month.
MONTH_CLOSE_DAY = 6

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def weekly_overtime(shifts: DataFrame, agency_id: str = AGENCY_ID) -> DataFrame:
    """Return employee weeks exceeding ``REGULAR_HOURS`` across all communities, with overtime cost at base rate."""
    employee_shifts = shifts.filter(
        f"shift_date IS NOT NULL AND hours_worked > 0 AND employee_id <> {text_literal(agency_id)}"
    ).selectExpr(
        "employee_id",
        f"{week_start('shift_date')} AS week_start",
        "shift_date",
        "shift_id",
        "community_id",
        f"{to_decimal('hours_worked', HIGH_PRECISION_DECIMAL_TYPE)} AS hours",
        "hourly_rate",
    )
    group_cols = ["employee_id", "week_start"]
    cumulative_hours = f"{to_decimal('coalesce(earlier_hours, 0)', HIGH_PRECISION_DECIMAL_TYPE)} + hours"
    overtime_cost = to_decimal(
        f"double(greatest(0, least(hours, {cumulative_hours} - {REGULAR_HOURS}))) * hourly_rate",
        HIGH_PRECISION_DECIMAL_TYPE,
    )
    agg_exprs = exprs(
        f"{to_decimal('sum(hours)', HIGH_PRECISION_DECIMAL_TYPE)} AS hours",
        f"double(sum({overtime_cost})) AS overtime_cost",
        "count(DISTINCT community_id) AS community_count",
    )
    return (
        with_preceding_aggregate(
            with_bounded_task_size(employee_shifts),
            group_cols,
            ["shift_date", "shift_id"],
            "sum",
            "hours",
            "earlier_hours",
        )
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .filter(f"hours > {REGULAR_HOURS}")
        .selectExpr(
            *group_cols,
            "double(hours) AS total_hours",
            f"double(hours - {REGULAR_HOURS}) AS overtime_hours",
            "overtime_cost",
            "community_count",
        )
    )


def labor_cost_restatement(landed: Landed) -> DataFrame:
    """Compare each community's monthly shift count and cost at month-end close with the current values.

    To avoid rebuilding the cleaned shifts for every close, rows are deduplicated to the latest version
    per shift and first close after ingestion. Each version is valid from that close until the next version's.
    """
    first_close = f"{month_of(f'date_sub(date(ingested_at), {MONTH_CLOSE_DAY - 1})')} AS first_close"
    raw_shifts = cleaning.select_raw_columns(landed.rows(SHIFTS), SHIFTS).selectExpr(
        "*", first_close
    )
    unique_shifts, duplicate_candidates = split_duplicate_candidates(
        raw_shifts, ["shift_id"]
    )
    versions = newest(
        duplicate_candidates,
        ["shift_id", "first_close"],
        cleaning.recency_columns(SHIFTS),
    ).selectExpr(
        "*",
        "lead(first_close) OVER (PARTITION BY shift_id ORDER BY first_close) AS replaced_by_close",
    )
    validated_shifts = cleaning.validate_rows(
        union_all([versions, unique_shifts]), SHIFTS, landed
    )
    agg_exprs = exprs(
        "count_if(was_reported) AS reported_shifts",
        "count_if(is_current) AS current_shifts",
        f"{total('if(was_reported, cost, NULL)')} AS reported_cost",
        f"{total('if(is_current, cost, NULL)')} AS current_cost",
    )
    return (
        validated_shifts.selectExpr("*", f"{month_of('shift_date')} AS month")
        .filter(f"NOT is_dropped AND {landed.period.contains('month')}")
        .selectExpr(
            "community_id",
            "month",
            "hours_worked * hourly_rate AS cost",
            "first_close <= month AND (replaced_by_close <= month) IS NOT TRUE AS was_reported",
            "replaced_by_close IS NULL AS is_current",
        )
        .groupBy("community_id", "month")
        .agg(*agg_exprs)
        .filter("reported_shifts + current_shifts > 0")
    )


def staff_turnover(model: FeedModel, agency_id: str = AGENCY_ID) -> DataFrame:
    """Compute in-house headcount, joiners, leavers, turnover and agency shift share per community and month.

    Joiners are null in the period's first month and leavers in its last, because they can't be determined.
    """
    period = model.period
    over_clause = "OVER (PARTITION BY community_id, employee_id)"
    staff_months = (
        with_bounded_task_size(model.shifts)
        .filter(f"employee_id IS NOT NULL AND {period.contains('shift_date')}")
        .groupBy(
            "community_id", "employee_id", *exprs(f"{month_of('shift_date')} AS month")
        )
        .count()
        .selectExpr(
            "*",
            f"employee_id <> {text_literal(agency_id)} AS is_own",
            f"month = min(month) {over_clause} AS is_first",
            f"month = max(month) {over_clause} AS is_last",
        )
    )
    agg_exprs = exprs(
        "count_if(is_own) AS staff",
        f"if(month > {period.start_sql}, count_if(is_own AND is_first), NULL) AS joiners",
        f"if(last_day(month) < {period.as_of_sql}, count_if(is_own AND is_last), NULL) AS leavers",
        f"{percentage('sum(if(is_own, 0, count))', 'sum(count)')} AS agency_shift_pct",
    )
    community_months = staff_months.groupBy("community_id", "month").agg(*agg_exprs)
    return community_months.selectExpr(
        "*", f"{percentage('leavers', 'staff')} AS turnover_pct"
    )


def staff_headcount(model: FeedModel) -> DataFrame:
    """Estimate distinct staff per community, region and company, by month and across all months (null month).

    HyperLogLog sketches are built once per community and month and merged for each rollup, so an
    employee who works at several sites is counted once.
    """
    sketches = (
        with_bounded_task_size(model.shifts)
        .filter("employee_id IS NOT NULL AND shift_date IS NOT NULL")
        .groupBy("community_id", *exprs(f"{month_of('shift_date')} AS shift_month"))
        .agg(*exprs("count(*) AS shifts", f"{distinct_sketch('employee_id')} AS staff"))
    )
    rollup_levels = inline_rows(
        "'community' AS level, community_id AS area",
        "'region' AS level, region AS area",
        "'company' AS level, 'all' AS area",
    )
    return (
        sketches.join(model.communities, "community_id")
        .selectExpr("shift_month", "shifts", "staff", rollup_levels)
        .selectExpr("*", "explode(array(shift_month, NULL)) AS month")
        .groupBy("level", "area", "month")
        .agg(
            *exprs(
                "sum(shifts) AS shift_count",
                "hll_sketch_estimate(hll_union_agg(staff)) AS headcount",
            )
        )
    )


def shift_cost_quantiles(model: FeedModel) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of shift cost by region, role and month."""
    quantiles = f"percentile_approx(labor_cost, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS costs"
    return (
        with_bounded_task_size(model.shifts)
        .filter("shift_date IS NOT NULL AND labor_cost IS NOT NULL")
        .join(broadcast_if_small(model.communities), "community_id")
        .groupBy("region", "role", *exprs(f"{month_of('shift_date')} AS month"))
        .agg(*exprs("count(*) AS shift_count", quantiles))
        .selectExpr(
            "* EXCEPT (costs)",
            "costs[0] AS cost_p50",
            "costs[1] AS cost_p90",
            "costs[2] AS cost_p99",
        )
    )
