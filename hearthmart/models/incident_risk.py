"""Predict each resident's risk of an incident shortly after a monthly acuity reading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hearthmart.feeds import RESIDENT_SNAPSHOTS
from hearthmart.functions.sql import date_literal, exprs, union_all
from hearthmart.layers import cleaning, entities
from hearthmart.layers.model import FeedModel
from hearthmart.models.logistic import predict_probability
from hearthmart.sources.storage import materialize

HORIZON_DAYS = 30
# The gap between these dates prevents leakage: every training label is known before the first scored reading.
TRAIN_BEFORE = date(2024, 12, 1)
SCORE_FROM = date(2025, 1, 1)

_LOOK_BACK_DAYS = 365
_FEATURES = {
    "community": "community_id",
    "level": "care_level",
    "acuity": "acuity_score - 5D",
    "decades_over_85": "least(greatest(coalesce(year(snapshot_date) - year(dob) - 85, 0), -30), 30) DIV 5 / 2",
    "log_past_incidents": "log1p(past_incidents)",
    "log_months_observed": "ln(past_readings)",
}


def build_labeled_examples(model: FeedModel) -> DataFrame:
    """Build features and the ``had_incident`` label for each reading taken during a resident's stay.

    Care level, community and age come from the reading's own snapshot rather than from the dimension
    tables, which later exports overwrite. The label is null until the prediction horizon has elapsed.
    """
    readings = entities.scored_snapshots(model.silver.snapshots())
    readings = cleaning.parse_columns(
        readings, RESIDENT_SNAPSHOTS, ["dob", "care_level"]
    ).selectExpr("*", "unix_date(snapshot_date) AS day")
    incidents_by_day = model.incidents.dropna(
        subset=["resident_id", "incident_date"]
    ).groupBy("resident_id", *exprs("unix_date(incident_date) AS day"))
    lookback_window = (
        f"(PARTITION BY resident_id ORDER BY day RANGE {_LOOK_BACK_DAYS} PRECEDING)"
    )
    label_window = f"(PARTITION BY resident_id ORDER BY day RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING)"
    horizon_elapsed = (
        f"date_add(snapshot_date, {HORIZON_DAYS}) <= {model.period.as_of_sql}"
    )
    return (
        union_all([readings, incidents_by_day.count()])
        .selectExpr(
            "*",
            f"coalesce(sum(count) OVER {lookback_window}, 0) AS past_incidents",
            f"count(snapshot_date) OVER {lookback_window} AS past_readings",
            f"count(count) OVER {label_window} > 0 AS incident_follows",
        )
        .join(
            model.stays.select("resident_id", "first_date", "last_date"), "resident_id"
        )
        .filter("snapshot_date BETWEEN first_date AND last_date")
        .selectExpr(
            "resident_id",
            "snapshot_date",
            f"if({horizon_elapsed}, incident_follows, NULL) AS had_incident",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )


def score_readings(
    model: FeedModel, train_before: date = TRAIN_BEFORE, score_from: date = SCORE_FROM
) -> DataFrame:
    """Train on labeled readings before ``train_before`` and predict ``risk`` for those on or after ``score_from``."""
    examples = materialize(build_labeled_examples(model))
    training_df = examples.filter(
        f"snapshot_date < {date_literal(train_before)} AND had_incident IS NOT NULL"
    )
    scoring_df = examples.filter(f"snapshot_date >= {date_literal(score_from)}")
    predictions = predict_probability(
        training_df, scoring_df, list(_FEATURES), "had_incident", "risk"
    )
    return predictions.select("resident_id", "snapshot_date", "had_incident", "risk")
