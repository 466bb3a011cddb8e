"""Predict star ratings from review text."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.sql import date_literal
from hearthmart.operators.sizing import spread
from hearthmart.sources.storage import materialize

TRAIN_BEFORE = date(2025, 1, 1)
VALID_RATING = "if(rating BETWEEN 1 AND 5, rating, NULL)"
WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+(?:[-\x27’][\p{L}\p{M}\p{N}]++)*+"

# Terms are hashed into this many features, so none are dropped regardless of vocabulary size.
_NUM_FEATURES = 1 << 18
_ITERATIONS = 40
_RIDGE_PENALTY = 0.01
_MIDDLE_RATING = 3.0


def _with_features(df: DataFrame, text_col: str) -> DataFrame:
    """Add a ``features`` column of L1-normalized unigram and bigram frequencies. Bigrams capture negation."""
    words = df.selectExpr(
        "*", f"regexp_extract_all(lower({text_col}), r'{WORD_PATTERN}', 0) AS _words"
    )
    bigrams = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(words)
    terms = bigrams.selectExpr(*df.columns, "concat(_words, _pairs) AS _terms")
    term_counts = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="_terms", outputCol="_counts"
    ).transform(terms)
    return Normalizer(p=1, inputCol="_counts", outputCol="features").transform(
        term_counts
    )


@dataclass(frozen=True)
class RatingModel:
    """Ridge regression model that predicts star ratings from text.

    Falls back to ``mean_rating`` if the training set is empty or all its ratings are equal.
    """

    mean_rating: float
    regression: LinearRegressionModel | None = None

    @classmethod
    def fit(cls, reviews: DataFrame) -> RatingModel:
        """Fit the model. Every row must have a ``review_text`` and a valid ``rating``."""
        examples = materialize(
            _with_features(reviews, "review_text").select("rating", "features")
        )
        count, mean, has_variance = examples.selectExpr(
            "count(*)", "avg(rating)", "min(rating) < max(rating)"
        ).first()
        if not has_variance:
            return cls(mean or _MIDDLE_RATING)
        ridge = LinearRegression(
            labelCol="rating",
            regParam=_RIDGE_PENALTY / count,
            standardization=False,
            solver="l-bfgs",
            maxIter=_ITERATIONS,
        )
        return cls(mean, ridge.fit(examples))

    def rate(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the rating predicted from ``text_col``, clipped to the range 1 to 5."""
        if self.regression is None:
            return df.withColumn(output_col, F.lit(self.mean_rating))
        predictions = self.regression.transform(_with_features(df, text_col))
        return predictions.selectExpr(
            *df.columns, f"least(greatest(prediction, 1), 5) AS {output_col}"
        )


def filter_reviews_with_text(reviews: DataFrame) -> DataFrame:
    """Return reviews with non-null text, setting any invalid ``rating`` to null."""
    reviews_with_text = reviews.filter("review_text IS NOT NULL")
    columns = (
        "review_id",
        "community_id",
        "review_date",
        "review_text",
        f"{VALID_RATING} AS rating",
    )
    return spread(reviews_with_text.selectExpr(*columns), "review_id")


def predict_ratings(reviews: DataFrame, train_before: date = TRAIN_BEFORE) -> DataFrame:
    """Train on reviews with valid ratings before ``train_before``, and score all other reviews that have text."""
    reviews_with_text = filter_reviews_with_text(reviews)
    is_training = f"rating IS NOT NULL AND review_date < {date_literal(train_before)}"
    model = RatingModel.fit(reviews_with_text.filter(is_training))
    predictions = model.rate(
        reviews_with_text.filter(f"({is_training}) IS NOT TRUE"),
        "review_text",
        "predicted_rating",
    )
    return predictions.select("review_id", "rating", "predicted_rating")
