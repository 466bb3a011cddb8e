"""Model queries that train on earlier feed data and score later data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmart.layers.model import FeedModel
from hearthmart.models import (
    care_mix,
    incident_risk,
    labor_hours,
    lead_conversion,
    review_rating,
    themes,
)


def care_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the care-level distribution of current residents for each of the next twelve months."""
    return care_mix.project_care_mix(FeedModel.from_parquet(spark, data_dir))


def lead_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the move-in probability of each recent lead."""
    return lead_conversion.score_leads(FeedModel.from_parquet(spark, data_dir).leads)


def incident_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an incident in the 30 days after each recent monthly reading."""
    return incident_risk.score_readings(FeedModel.from_parquet(spark, data_dir))


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the star rating of each recent or unrated review from its text."""
    return review_rating.predict_ratings(
        FeedModel.from_parquet(spark, data_dir).reviews
    )


def labor_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily labor hours per community for the last four weeks."""
    return labor_hours.backtest(FeedModel.from_parquet(spark, data_dir))


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review themes per community, with their frequency and sentiment."""
    return themes.summarize_community_themes(
        FeedModel.from_parquet(spark, data_dir).reviews
    )
