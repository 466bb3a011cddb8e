"""Logistic regression on scalar feature columns, shared by the binary classification models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.sources.storage import make_scratch_folder

_HASHED_FEATURES = 1 << 15
# The ridge penalty acts as a normal prior of this precision on each weight, shrinking rare categories to the mean.
_PRIOR_PRECISION = 4.0


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit on ``training_df`` and add the probability that ``label_col`` is true to ``scoring_df`` as ``output_col``.

    String features are hashed as categories, so null or unseen values carry no signal. Duplicate
    examples are aggregated into one weighted row before fitting.
    """
    examples = (
        training_df.groupBy(
            *feature_cols, F.col(label_col).cast("double").alias("label")
        )
        .count()
        .persist()
    )
    try:
        total_count, positive_count = examples.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
        ).first()
        if positive_count in (0, total_count):
            return scoring_df.withColumn(
                output_col, F.lit((positive_count + 1) / (total_count + 2))
            )
        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / total_count,
            standardization=False,
            tol=1e-4,
        )
        model = regression.fit(hasher.transform(examples.hint("rebalance")))
    finally:
        examples.unpersist()
    predictions = _strip_training_summary(model, scoring_df.sparkSession).transform(
        hasher.transform(scoring_df)
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the SparkSession, which can't be serialized to executors once it has observed metrics.
    """
    path = f"{make_scratch_folder(spark, 'model')}/logistic"
    model.save(path)
    return LogisticRegressionModel.load(path)
