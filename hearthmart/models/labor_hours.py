"""Forecast each community's daily staff hours.

A forecast is the community's recent level times a day-of-week seasonal factor. The level is an
exponentially weighted mean. The factors are estimated per community and shrunk towards the
company-wide factors when the community has little history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.functions.arithmetic import total
from hearthmart.functions.sql import exprs
from hearthmart.layers.model import Model
from hearthmart.operators import spans
from hearthmart.operators.sizing import with_bounded_task_size
from hearthmart.sources.storage import materialize

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 14
# Weeks of history at which the community and company-wide weekday factors have equal weight.
PATTERN_WEEKS = 52


def backtest(model: Model, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the period's last ``horizon_days``, fit on the earlier days, and return forecast and actual hours."""
    period = model.period
    cutoff = f"date_sub({period.as_of_sql}, {horizon_days})"
    hours_worked = materialize(
        with_bounded_task_size(model.shifts)
        .filter(period.contains("shift_date"))
        .groupBy("community_id", *exprs("shift_date AS date"))
        .agg(*exprs(f"{total('hours_worked')} AS hours"))
    )
    date_ranges = hours_worked.groupBy("community_id").agg(
        *exprs("min(date) AS first_date", f"{period.as_of_sql} AS last_date")
    )
    daily_series = (
        spans.explode_by_day(date_ranges.filter(f"first_date <= {cutoff}"))
        .join(hours_worked, ["community_id", "date"], "left")
        .selectExpr(
            "community_id",
            "date",
            "weekday(date) AS weekday",
            "coalesce(hours, 0) AS hours",
        )
    )
    forecast_params = fit_weekday_forecasts(
        daily_series.filter(f"date <= {cutoff}").selectExpr(
            "*", f"datediff({cutoff}, date) AS age"
        )
    )
    return (
        daily_series.filter(f"date > {cutoff}")
        .join(forecast_params, "community_id")
        .selectExpr(
            "community_id",
            "date",
            "hours AS actual_hours",
            "greatest(level * coalesce(factors[weekday], 1), 0) AS forecast_hours",
        )
    )


def fit_weekday_forecasts(history: DataFrame) -> DataFrame:
    """Estimate each community's ``level`` and weekday ``factors`` from daily ``hours`` and their ``age`` in days."""
    decay_weight = f"pow(0.5D, age / {HALF_LIFE_DAYS})"
    weekday_stats = history.groupBy("community_id", "weekday").agg(
        *exprs(
            "count(*) AS weeks",
            "greatest(avg(hours), 0) AS usual",
            f"sum({decay_weight} * hours) AS recent_hours",
            f"sum({decay_weight}) AS recent_days",
        )
    )
    # These windows run over at most seven rows per community.
    community_window = "OVER (PARTITION BY community_id)"
    weekday_window = "OVER (PARTITION BY weekday)"
    blended_factor = f"(weeks * own_factor + {PATTERN_WEEKS} * company_factor) / (weeks + {PATTERN_WEEKS})"
    return (
        weekday_stats.selectExpr("*", f"avg(usual) {community_window} AS usual_day")
        .selectExpr(
            "*",
            "coalesce(try_divide(usual, usual_day), 1) AS own_factor",
            f"coalesce(try_divide(sum(usual) {weekday_window}, sum(usual_day) {weekday_window}), 1) AS company_factor",
        )
        .selectExpr("*", f"{blended_factor} AS factor")
        .groupBy("community_id")
        .agg(
            *exprs(
                "try_divide(sum(recent_hours), sum(recent_days * factor)) AS level",
                "map_from_entries(collect_list(struct(weekday, factor))) AS factors",
            )
        )
    )
