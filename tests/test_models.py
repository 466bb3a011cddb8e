"""Model tests covering holdout performance, data leakage and empty training sets."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hearthmart.layers.model import FeedModel
from hearthmart.models import incident_risk, labor_hours, lead_conversion
from hearthmart.queries import predictions
from tests.compare import assert_same_rows, query_reference, rows


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_lead_scores_meet_auc_and_calibration_thresholds_without_label_leakage(
    spark, medium_dir
):
    scored_pdf = predictions.lead_conversion_model(spark, medium_dir).toPandas()
    labeled_pdf = scored_pdf.dropna(subset="won")
    assert compute_roc_auc(labeled_pdf.won, labeled_pdf.win_probability) >= 0.72
    assert labeled_pdf.win_probability.mean() == pytest.approx(
        labeled_pdf.won.mean(), abs=0.08
    )

    masked_df = FeedModel.from_parquet(spark, medium_dir).leads.selectExpr(
        "* EXCEPT (status, deposit_date, move_in_date, lost_reason)",
        "if(created_date < DATE'2025-01-01', status, 'Won') AS status",
    )
    masked_scores = dict(
        rows(lead_conversion.score_leads(masked_df), "lead_id", "win_probability")
    )
    assert masked_scores == pytest.approx(
        dict(zip(scored_pdf.lead_id, scored_pdf.win_probability)), abs=1e-9
    )


def test_every_holdout_lead_has_valid_probability(spark, messy_dir):
    query = """SELECT lead_id, CASE status WHEN 'Won' THEN true WHEN 'Lost' THEN false END, true
               FROM result WHERE created_date >= '2025-01-01'"""
    scored_df = predictions.lead_conversion_model(spark, messy_dir)
    actual = rows(scored_df, "lead_id", "won", "win_probability BETWEEN 0 AND 1")
    assert_same_rows(actual, query_reference(messy_dir, "silver_leads", query))


def test_incident_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    labeled_pdf = (
        predictions.incident_risk_model(spark, medium_dir)
        .toPandas()
        .dropna(subset="had_incident")
    )
    assert compute_roc_auc(labeled_pdf.had_incident, labeled_pdf.risk) >= 0.65
    assert labeled_pdf.risk.mean() == pytest.approx(
        labeled_pdf.had_incident.mean(), abs=0.04
    )


def test_incident_labels_cover_thirty_days_after_reading(spark, messy_dir):
    resident_days = set(
        query_reference(
            messy_dir, "resident_days", "SELECT resident_id, date FROM result"
        )
    )
    incidents = set(
        query_reference(
            messy_dir,
            "silver_incidents",
            "SELECT resident_id, incident_date FROM result",
        )
    )
    expected = []
    for resident, day, _ in query_reference(messy_dir, "acuity_readings"):
        if day >= date(2025, 1, 1) and (resident, day) in resident_days:
            had_incident = any(
                (resident, day + timedelta(n)) in incidents for n in range(1, 31)
            )
            expected.append(
                (
                    resident,
                    day,
                    had_incident if day <= date(2025, 5, 31) else None,
                    True,
                )
            )
    scored_df = predictions.incident_risk_model(spark, messy_dir)
    assert_same_rows(
        rows(
            scored_df,
            "resident_id",
            "snapshot_date",
            "had_incident",
            "risk BETWEEN 0 AND 1",
        ),
        expected,
    )


def test_incident_features_ignore_future_incidents(spark, messy_dir):
    full, truncated = (FeedModel.from_parquet(spark, messy_dir) for _ in range(2))
    truncated.incidents = full.incidents.where("incident_date <= DATE'2025-01-31'")
    full_df, truncated_df = (
        incident_risk.build_labeled_examples(m).where(
            "snapshot_date <= DATE'2025-01-31'"
        )
        for m in (full, truncated)
    )
    assert_same_rows(
        full_df.drop("had_incident").collect(),
        truncated_df.drop("had_incident").collect(),
    )


def test_predicted_ratings_beat_mean_baseline(spark, medium_dir):
    query = """SELECT avg(rating) FROM result
               WHERE review_text NOTNULL AND rating BETWEEN 1 AND 5 AND review_date < '2025-01-01'"""
    [(mean,)] = query_reference(medium_dir, "silver_reviews", query)
    scored_pdf = (
        predictions.review_rating_model(spark, medium_dir)
        .toPandas()
        .dropna(subset="rating")
    )
    assert (scored_pdf.predicted_rating - scored_pdf.rating).abs().mean() <= 0.7 * (
        mean - scored_pdf.rating
    ).abs().mean()


def test_rating_model_scores_any_review_using_only_its_full_text(
    spark, small_dir, tables_of
):
    padding = "We came by. " * 2_000
    texts = [
        "",
        "…",
        "食事が良い",
        f"{padding}superb",
        f"{padding}dreadful",
        "superb",
        "superb",
    ]
    added = [
        {"review_id": f"new {n}", "community_id": f"C00{n + 1}", "review_text": t}
        for n, t in enumerate(texts)
    ]
    sample = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for name in ("reviews", "communities")
    }
    scored_df = predictions.review_rating_model(
        spark, tables_of(**sample | {"reviews": sample["reviews"] + added})
    )
    ratings = [
        rating
        for _, rating in rows(
            scored_df.where("review_id LIKE 'new%'"), "review_id", "predicted_rating"
        )
    ]
    assert len(ratings) == len(texts) and all(1 <= rating <= 5 for rating in ratings)
    assert ratings[3] > ratings[4]
    assert ratings[5] == ratings[6]


def test_hours_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, medium_dir
):
    query = "SELECT community_id, shift_date, coalesce(sum(hours_worked), 0) FROM result GROUP BY ALL"
    daily_hours = {
        row[:2]: row[2] for row in query_reference(medium_dir, "silver_shifts", query)
    }
    first_test_day = date(2025, 6, 3)
    forecast = predictions.labor_hours_forecast(spark, medium_dir).collect()
    forecast_error = naive_error = 0.0
    for community, day, actual, predicted in forecast:
        assert (
            actual == pytest.approx(daily_hours.get((community, day), 0))
            and predicted >= 0
        )
        baseline_day = first_test_day + timedelta((day - first_test_day).days % 7 - 7)
        forecast_error += abs(predicted - actual)
        naive_error += abs(daily_hours.get((community, baseline_day), 0) - actual)
    assert len(forecast) == 28 * len(
        {community for community, day in daily_hours if day and day < first_test_day}
    )
    assert forecast_error <= 0.95 * naive_error

    truncated = FeedModel.from_parquet(spark, medium_dir)
    truncated.shifts = truncated.shifts.where(f"shift_date < DATE'{first_test_day}'")
    assert_same_rows(
        labor_hours.backtest(truncated).drop("actual_hours").collect(),
        [(*r[:2], r[3]) for r in forecast],
    )


def test_forecast_is_never_negative_or_null(spark, tables_of):
    shift_values = [
        ("C1", "2025-06-02", "-8"),
        ("C2", "2024-01-01", None),
        ("C3", "2025-06-03", "8"),
    ]
    shifts = [
        {
            "shift_id": c,
            "community_id": c,
            "shift_date": d,
            "hours_worked": h,
            "role": "RN",
            "hourly_rate": "{'RN': 1}",
        }
        for c, d, h in shift_values
    ]
    forecast_df = predictions.labor_hours_forecast(spark, tables_of(shifts=shifts))
    assert (
        rows(forecast_df, "community_id", "forecast_hours")
        == [("C1", 0.0)] * 28 + [("C2", 0.0)] * 28
    )


@pytest.mark.parametrize(
    "frames",
    [
        [
            "My mother found the {theme} {opinion}.",
            "The {theme} was {opinion} this week!",
        ],
        [
            "Honestly, {theme}: {opinion}.",
            "Cousin Vera rates {theme} {opinion} lately",
            "Such {opinion} {theme}, alas",
        ],
    ],
    ids=["with articles", "without"],
)
def test_detects_known_themes_and_their_sentiment(spark, tables_of, frames):
    # Synthetic reviews: C1's are positive about the garden and negative about the laundry; C2's are the reverse.
    rng, reviews = random.Random(1), []
    for i in range(300):
        community, theme = rng.choice(["C1", "C2"]), rng.choice(
            ["rose garden", "rose garden", "laundry"]
        )
        is_praise = (community == "C1") == (theme == "rose garden")
        opinion = rng.choice(["lovely", "superb"] if is_praise else ["awful", "shabby"])
        text = rng.choice(frames).format(theme=theme, opinion=opinion)
        rating = "5" if is_praise else "1"
        reviews.append(
            {
                "review_id": str(i),
                "community_id": community,
                "rating": rating,
                "review_text": text,
            }
        )
    actual = {
        tuple(row[:2]): row
        for row in predictions.review_themes(
            spark, tables_of(reviews=reviews)
        ).collect()
    }
    assert actual.keys() == {
        (community, theme)
        for community in ("C1", "C2")
        for theme in ("rose garden", "laundry")
    }
    for (community, theme), row in actual.items():
        is_praise = (community == "C1") == (theme == "rose garden")
        assert (
            row.praise_count if is_praise else row.complaint_count
        ) == row.review_count
        assert row.weight == pytest.approx(
            2 / 3 if theme == "rose garden" else 1 / 3, abs=0.1
        )


def test_detects_small_community_theme_despite_skewed_review_counts(spark, tables_of):
    # Synthetic reviews.
    review_values = [
        ("C1", "5", "The meals were lovely."),
        ("C1", "1", "The laundry was awful."),
    ] * 4500
    review_values += [("C2", "1", "The elevator was awful.")] * 40 + [
        ("C2", "5", "The piano was lovely.")
    ] * 2
    columns = ("review_id", "community_id", "rating", "review_text")
    reviews = [
        dict(zip(columns, (str(n), *row))) for n, row in enumerate(review_values)
    ]
    result_df = predictions.review_themes(spark, tables_of(reviews=reviews)).where(
        "community_id = 'C2'"
    )
    expected = [("elevator", 40, 40 / 42, 40), (None, 2, 2 / 42, 0)]
    assert_same_rows(
        rows(result_df, "theme", "review_count", "weight", "complaint_count"), expected
    )


def test_models_handle_empty_training_data(spark, tables_of):
    data_dir = tables_of(
        leads=[{"lead_id": "P1", "community_id": "C1", "created_date": "2025-02-01"}],
        reviews=[{"review_id": "V1", "community_id": "C1", "review_text": "fine"}],
    )
    assert rows(predictions.lead_conversion_model(spark, data_dir)) == [
        ("P1", None, 0.5)
    ]
    assert rows(predictions.review_rating_model(spark, data_dir)) == [("V1", None, 3.0)]
    assert predictions.review_themes(spark, data_dir).isEmpty()
    assert predictions.incident_risk_model(spark, data_dir).isEmpty()


@pytest.fixture
def observing_spark(spark):
    """Return the Spark session after collecting an ``Observation`` metric, as every refresh does."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    return spark


def test_lead_scoring_works_in_session_with_observed_metrics(
    observing_spark, messy_dir
):
    scored_df = predictions.lead_conversion_model(observing_spark, messy_dir)
    assert set(rows(scored_df, "win_probability BETWEEN 0 AND 1")) == {(True,)}


def test_incident_risk_scoring_works_in_session_with_observed_metrics(
    observing_spark, messy_dir
):
    scored_df = predictions.incident_risk_model(observing_spark, messy_dir)
    assert set(rows(scored_df, "risk BETWEEN 0 AND 1")) == {(True,)}
