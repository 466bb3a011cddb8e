"""Predict the probability that a lead converts to a move-in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hearthmart.functions.sql import date_literal
from hearthmart.models.logistic import predict_probability

SCORE_FROM = date(2025, 1, 1)

# Use only features known early in the funnel: a deposit or move-in date would leak the label.
_FEATURES = {
    "source": "lead_source",
    "community": "community_id",
    "toured": "if(tour_date IS NULL, 'no', 'yes')",
    "fortnights_to_tour": "least(greatest(datediff(tour_date, created_date), 0), 90) / 14",
}


def score_leads(leads: DataFrame, score_from: date = SCORE_FROM) -> DataFrame:
    """Predict ``win_probability`` for leads created on or after ``score_from``, training on earlier won or lost leads."""
    examples = leads.selectExpr(
        "lead_id",
        "created_date",
        "CASE status WHEN 'Won' THEN true WHEN 'Lost' THEN false END AS won",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    training_df = examples.filter(
        f"created_date < {date_literal(score_from)} AND won IS NOT NULL"
    )
    scoring_df = examples.filter(f"created_date >= {date_literal(score_from)}")
    predictions = predict_probability(
        training_df, scoring_df, list(_FEATURES), "won", "win_probability"
    )
    return predictions.select("lead_id", "won", "win_probability")
