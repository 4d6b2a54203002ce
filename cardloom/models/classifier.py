"""Fraud classifiers that are saved together with their feature expressions.

This prevents training-serving skew. Missing feature values are imputed, so rows with null fields or
unseen categories are scored like any other.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    SQLTransformer,
    StringIndexer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.geo import DEGREES_FROM_HOME
from cardloom.operators.checks import CheckFailed
from cardloom.runtime.scratch import scratch_path
from cardloom.schemas import EVENT_TIME

# Row-level features. `category_rate` is the category's fraud rate in the training data.
TRANSACTION_FEATURES = {
    "log_amt": "ln(1 + abs(amt))",
    "tiny_amt": "greatest(2 - ln(1 + abs(amt)), 0)",
    "large_amt": "least(greatest(ln(1 + abs(amt)) - 4, 0), 5)",
    "late_evening": f"hour({EVENT_TIME}) >= 22",
    "small_hours": f"hour({EVENT_TIME}) <= 5",
    "far": f"{DEGREES_FROM_HOME} > 2",
    "category_risk": "ln(category_rate + 0.002)",
}
TRANSACTION_INPUT_COLUMNS = (
    EVENT_TIME,
    "category",
    "amt",
    "lat",
    "long",
    "merch_lat",
    "merch_long",
)

# These require the columns added by `operators.versions.with_features_as_of`.
SNAPSHOT_FEATURES = {
    "has_snapshot": "batch_run_ts IS NOT NULL",
    "served_rate": "fraud_rate",
    "above_served_amt": "ln((1 + abs(amt)) / (1 + abs(avg_amt)))",
    "served_velocity": "ln(1 + abs(avg_velocity_per_card))",
}

# These require the columns added by `analytics.cards.with_card_history`.
CARD_FEATURES = {
    "above_usual_amt": "ln(abs(amt_ratio) + 0.01)",
    "recent_purchase": "exp(-seconds_since_previous / 7200)",
    "new_merchant": "new_merchant",
}

_CATEGORY_SMOOTHING_ROWS = 50.0


def filter_labelled(transactions: DataFrame) -> DataFrame:
    """Keep the rows labelled 0 or 1, which can be used for training and evaluation."""
    return transactions.filter("is_fraud IN (0, 1)")


def build_logistic_regression(reg_param: float = 0.001) -> LogisticRegression:
    return LogisticRegression(
        family="binomial", regParam=reg_param, maxIter=30, tol=1e-4
    )


@dataclass(frozen=True)
class FraudModel:
    stages: PipelineModel

    @classmethod
    def train(
        cls,
        transactions: DataFrame,
        features: Mapping[str, str] = TRANSACTION_FEATURES,
        classifier: Estimator | None = None,
    ) -> FraudModel:
        """Fit on all rows labelled 0 or 1."""
        training_data = filter_labelled(transactions).withColumn(
            "label", F.expr("double(is_fraud)")
        )
        if training_data.isEmpty():
            raise CheckFailed("there are no labelled transactions to train on")
        feature_columns = {
            f"input_{name}": f"coalesce(double({sql}), 0)"
            for name, sql in features.items()
        }
        stages = [
            # JSON encoding makes null its own category, distinct from any string value.
            _build_column_transformer({"category_key": "to_json(array(category))"}),
            StringIndexer(
                inputCol="category_key", outputCol="category_no", handleInvalid="keep"
            ),
            TargetEncoder(
                inputCol="category_no",
                outputCol="category_rate",
                handleInvalid="keep",
                smoothing=_CATEGORY_SMOOTHING_ROWS,
            ),
            _build_column_transformer(feature_columns),
            VectorAssembler(inputCols=list(feature_columns), outputCol="features"),
            classifier or build_logistic_regression(),
        ]
        *feature_stages, model = Pipeline(stages=stages).fit(training_data).stages
        return cls(
            PipelineModel(
                [
                    *feature_stages,
                    _strip_training_summary(model, training_data.sparkSession),
                ]
            )
        )

    @classmethod
    def load(cls, path: str) -> FraudModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save to a path that must not exist yet."""
        self.stages.save(path)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add `score`, the predicted fraud probability, to a batch or streaming DataFrame."""
        probability = vector_to_array(F.col("probability"))[1]
        scored = self.stages.transform(transactions)
        return scored.select(*transactions.columns, probability.alias("score"))


def _strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Drop the training summary by saving and reloading the model.

    The summary references the session, which Spark 4.1 cannot serialize for executors once an
    `Observation` has been used in it.
    """
    path = scratch_path(spark, "classifier")
    model.save(path)
    return model.load(path)


def _build_column_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
