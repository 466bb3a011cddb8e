"""Care level transitions, length of stay and repeat falls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmart.functions.dates import month_of
from hearthmart.functions.sql import exprs, inline_rows
from hearthmart.layers.model import FeedModel, Model
from hearthmart.operators.asof import carry_forward

REPEAT_FALL_WINDOW_DAYS = 30


def care_level_transitions(model: Model) -> DataFrame:
    """Count care level transitions per month, with the average days spent at the previous level.

    Versions with a null level, a null effective date or zero duration are ignored, as are versions
    whose level is unchanged from the previous one.
    """
    over_clause = "OVER (PARTITION BY resident_id ORDER BY effective_date)"
    level_starts = (
        model.care_versions.filter(
            "care_level IS NOT NULL AND effective_date IS NOT NULL"
        )
        .filter("end_date IS DISTINCT FROM effective_date")
        .selectExpr(
            "resident_id",
            "effective_date",
            "care_level AS to_level",
            f"lag(care_level) {over_clause} AS from_level",
        )
        .filter("from_level IS DISTINCT FROM to_level")
    )
    agg_exprs = exprs(
        "count(*) AS transitions",
        "count(DISTINCT resident_id) AS residents",
        "avg(days_before) AS avg_days_before",
    )
    return (
        level_starts.selectExpr(
            "*",
            f"datediff(effective_date, lag(effective_date) {over_clause}) AS days_before",
        )
        .filter("from_level IS NOT NULL")
        .groupBy(
            *exprs(f"{month_of('effective_date')} AS month"), "from_level", "to_level"
        )
        .agg(*agg_exprs)
    )


def repeat_falls(model: FeedModel) -> DataFrame:
    """Return falls within ``REPEAT_FALL_WINDOW_DAYS`` of the resident's previous fall, with the last known acuity."""
    falls = model.incidents.filter(
        r"resident_id IS NOT NULL AND incident_date IS NOT NULL AND incident_type RLIKE r'(?i)\A *fall *\z'"
    )
    window_spec = "PARTITION BY resident_id ORDER BY unix_date(incident_date)"
    repeat_fall_days = (
        falls.groupBy("resident_id", "incident_date")
        .count()
        .selectExpr(
            "resident_id",
            "incident_date",
            f"sum(count) OVER ({window_spec} RANGE BETWEEN {REPEAT_FALL_WINDOW_DAYS} PRECEDING AND 1 PRECEDING) AS prior_falls",
            f"bigint(datediff(incident_date, lag(incident_date) OVER ({window_spec}))) AS days_since_last",
        )
        .filter("prior_falls > 0")
    )
    with_acuity = carry_forward(
        repeat_fall_days,
        model.acuity_readings,
        "resident_id",
        on="incident_date",
        since="snapshot_date",
    )
    return falls.join(with_acuity, ["resident_id", "incident_date"]).select(
        "incident_id",
        "resident_id",
        "community_id",
        "incident_date",
        "prior_falls",
        "days_since_last",
        "acuity_score",
    )


def stay_survival_curve(model: Model) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for length of stay, by care level.

    Open stays are right-censored on the as-of date. Stays that began before the period are
    left-truncated at its start, because residents discharged earlier were never exported.
    """
    period = model.period
    stays = model.residents.selectExpr(
        "care_level",
        f"greatest(datediff({period.start_sql}, admit_date), 0L) AS entry",
        f"bigint(datediff(coalesce(discharge_date, {period.as_of_sql}), admit_date)) AS length",
        "int(discharge_date IS NOT NULL) AS ended",
    ).filter("length >= entry")
    events_expr = inline_rows(
        "entry AS stay_day, 1 AS joining, 0 AS discharges",
        "length AS stay_day, 0 AS joining, ended AS discharges",
        "length + 1 AS stay_day, -1 AS joining, 0 AS discharges",
    )
    window_spec = Window.partitionBy("care_level").orderBy("stay_day")
    return (
        stays.selectExpr("care_level", events_expr)
        .groupBy("care_level", "stay_day")
        .agg(*exprs("sum(joining) AS joining", "sum(discharges) AS discharges"))
        .select(
            "care_level",
            "stay_day",
            F.sum("joining").over(window_spec).alias("at_risk"),
            "discharges",
        )
        .filter("discharges > 0")
        .withColumn(
            "survival", F.product(F.expr("1 - discharges / at_risk")).over(window_spec)
        )
    )
