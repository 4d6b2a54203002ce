"""A small logistic regression with directly interpretable weights."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.geo import DEGREES_FROM_HOME
from cardloom.functions.times import is_night
from cardloom.models.classifier import TRANSACTION_INPUT_COLUMNS, filter_labelled
from cardloom.operators.versions import with_features_as_of
from cardloom.runtime.scratch import persisted
from cardloom.schemas import EVENT_TIME


def fit_risk_factors(
    transactions: DataFrame, history: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit the weights that minimise mean log loss plus `l2_penalty` times their sum of squares.

    Trains on the labelled rows where all four features are non-null, without standardisation.
    Returns an empty DataFrame unless both classes are present.
    """
    features = {
        "served_rate": F.expr("10 * fraud_rate"),
        "log_amt": F.expr("ln(1 + abs(amt))"),
        "night": is_night(EVENT_TIME),
        "far": F.expr(f"{DEGREES_FROM_HOME} > 2"),
    }
    labelled = filter_labelled(transactions).select(
        "id", "is_fraud", "state", *TRANSACTION_INPUT_COLUMNS
    )
    examples = with_features_as_of(labelled, history).select(
        "is_fraud",
        *[column.cast("double").alias(name) for name, column in features.items()],
    )
    spark = transactions.sparkSession
    with persisted(examples.dropna()) as training_data:
        row_count, fraud_count = training_data.agg(
            F.count("*"), F.count_if(F.expr("is_fraud = 1"))
        ).first()
        if fraud_count in (0, row_count):
            return _build_weight_table(spark, {}, row_count)
        # Spark's L2 penalty is `regParam` / 2 times the sum of squared weights.
        model = LogisticRegression(
            labelCol="is_fraud",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-10,
            maxIter=200,
        ).fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                training_data
            )
        )
    weights = {**dict(zip(features, model.coefficients)), "intercept": model.intercept}
    return _build_weight_table(spark, weights, row_count)


def _build_weight_table(
    spark: SparkSession, weights: dict[str, float], train_rows: int
) -> DataFrame:
    terms = F.lit(list(weights)).cast("array<string>")
    values = F.lit([float(weight) for weight in weights.values()]).cast("array<double>")
    table = spark.tvf.explode(F.map_from_arrays(terms, values)).toDF("term", "weight")
    return table.withColumn("train_rows", F.lit(train_rows).cast("bigint"))
