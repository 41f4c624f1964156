"""Logistic regression, fitted with Spark ML and persisted as a table of coefficients.

The table is published in the same commit as the model's evaluation metrics, and scoring with it
is a plain column expression.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit

from rollbook.sources.literals import literal_rows
from rollbook.sources.store import Draft, Store

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and a weight for each named feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, Column], label_col: str
    ) -> "LogisticModel":
        """Fit to the boolean `label_col`. The model is constant unless both classes are present."""
        row_count, positive_count = df.agg(count("*"), count_if(label_col)).first()
        if positive_count in (0, row_count):
            return cls(
                math.log((positive_count + 1) / (row_count - positive_count + 1)), {}
            )
        feature_vector = array_to_vector(
            array(*(feature.cast("double") for feature in features.values()))
        )
        train_df = df.select(
            feature_vector.alias("features"),
            col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-5, maxIter=50).fit(train_df)
        return cls(model.intercept, dict(zip(features, map(float, model.coefficients))))

    @classmethod
    def load(cls, store: Store, job: str) -> "LogisticModel":
        """Load the latest model saved by `job`."""
        weights = dict(store.read(f"{job}_coefficients").collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def probability(self, features: Mapping[str, Column]) -> Column:
        margin = lit(self.intercept)
        for name, weight in self.weights.items():
            margin += features[name].cast("double") * weight
        return 1 / (1 + exp(-margin))

    def save(
        self, commit: Draft, holdout_df: DataFrame, score_col: str, label_col: str
    ) -> None:
        """Write the model to `<job>_coefficients` and its holdout metrics to `<job>_quality`."""
        coefficients = {_INTERCEPT: self.intercept, **self.weights}.items()
        coefficients_df = literal_rows(
            commit.spark, "feature string, weight double", coefficients
        )
        commit.replace(f"{commit.job}_coefficients", coefficients_df)
        commit.replace(
            f"{commit.job}_quality",
            _evaluate_predictions(holdout_df, score_col, label_col),
        )


def _evaluate_predictions(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    row_count, positive_count, mean_score = df.agg(
        count("*"), count_if(label_col), avg(score_col)
    ).first()
    roc_auc = None
    if 0 < positive_count < row_count:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol=label_col
        )
        roc_auc = evaluator.evaluate(
            df.select(score_col, col(label_col).cast("double"))
        )
    return literal_rows(
        df.sparkSession,
        "held_out_rows bigint, positives bigint, mean_score double, roc_auc double",
        [(row_count, positive_count, mean_score, roc_auc)],
    )
