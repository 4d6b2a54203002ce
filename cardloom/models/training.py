"""Fraud classifier training jobs. All split by event time to prevent data leakage."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.analytics.cards import with_card_history
from cardloom.functions.times import Quarter, quarter_index, timestamp_literal
from cardloom.models.classifier import (
    CARD_FEATURES,
    TRANSACTION_INPUT_COLUMNS,
    TRANSACTION_FEATURES,
    SNAPSHOT_FEATURES,
    FraudModel,
    filter_labelled,
    build_logistic_regression,
)
from cardloom.models.evaluation import roc_auc
from cardloom.operators.projection import union_all
from cardloom.operators.versions import with_features_as_of
from cardloom.runtime.scratch import materialize
from cardloom.schemas import EVENT_TIME
from cardloom.sources.tables import FolderTable, generate_commit_name

# Each fit runs many short sequential jobs, so a few concurrent fits improve cluster utilization.
MAX_PARALLEL_FITS = 4

_SCORE_COLUMNS = {"id": "bigint", "is_fraud": "smallint", "score": "double"}


class ModelCandidate(NamedTuple):
    family: str
    setting: str
    feature_set: str
    classifier: Estimator
    inputs: Mapping[str, str]


def default_candidates() -> list[ModelCandidate]:
    feature_sets = {
        "own": TRANSACTION_FEATURES,
        "own+served+card": {
            **TRANSACTION_FEATURES,
            **SNAPSHOT_FEATURES,
            **CARD_FEATURES,
        },
    }
    candidates = []
    for name, features in feature_sets.items():
        for penalty in (0.001, 0.03):
            logistic = build_logistic_regression(penalty)
            candidates.append(
                ModelCandidate(
                    "logistic", f"penalty={penalty}", name, logistic, features
                )
            )
        forest = RandomForestClassifier(
            numTrees=15, maxDepth=6, minInstancesPerNode=10, impurity="entropy", seed=1
        )
        candidates.append(
            ModelCandidate("forest", "trees=15,depth=6", name, forest, features)
        )
    return candidates


def train_and_score(
    transactions: DataFrame,
    history: DataFrame,
    cutoff: datetime,
    model_path: str,
    scores_path: str,
) -> DataFrame:
    """Train on events before `cutoff`, save the model, and score events from `cutoff` onward."""
    input_df = transactions.select(
        "id", "is_fraud", "state", *TRANSACTION_INPUT_COLUMNS
    )
    features_df = materialize(with_features_as_of(input_df, history))
    FraudModel.train(
        _filter_before(features_df, cutoff),
        {**TRANSACTION_FEATURES, **SNAPSHOT_FEATURES},
    ).save(model_path)

    scoring_df = features_df.filter(F.col(EVENT_TIME) >= timestamp_literal(cutoff))
    scores_table = FolderTable(
        features_df.sparkSession, scores_path, _SCORE_COLUMNS
    ).create()
    commit_name = generate_commit_name("scores")
    scores_table.append(FraudModel.load(model_path).score(scoring_df), commit_name)
    return scores_table.read([commit_name])


def backtest(
    transactions: DataFrame, quarters: Sequence[Quarter], scores_path: str
) -> DataFrame:
    """Retrain at the start of each quarter, evaluate on that quarter, and write the scores.

    A quarter whose training data lacks either class gets no model and a null `roc_auc`.
    """
    spark = transactions.sparkSession
    timestamped_df = transactions.filter(F.isnotnull(EVENT_TIME))
    labelled_df = filter_labelled(timestamped_df).select(
        "id", "is_fraud", *TRANSACTION_INPUT_COLUMNS
    )
    split_counts = materialize(_count_split_rows(labelled_df, quarters))
    trainable_splits = split_counts.filter(
        "train_frauds BETWEEN 1 AND train_rows - 1"
    ).collect()

    def train_and_score_quarter(quarter: Quarter) -> DataFrame:
        model = FraudModel.train(_filter_before(labelled_df, quarter.start))
        return model.score(_filter_quarter_range(labelled_df, quarter)).withColumn(
            "test_quarter", F.lit(quarter.label)
        )

    scores_table = FolderTable(
        spark, scores_path, {"test_quarter": "string", **_SCORE_COLUMNS}
    ).create()
    test_quarters = sorted(Quarter.parse(row.test_quarter) for row in trainable_splits)
    commit_names = [generate_commit_name(quarter.label) for quarter in test_quarters]
    for commit_name, scored_df in zip(
        commit_names, _run_in_parallel(spark, train_and_score_quarter, test_quarters)
    ):
        scores_table.append(scored_df, commit_name)
    return split_counts.join(
        roc_auc(scores_table.read(commit_names), ["test_quarter"]),
        "test_quarter",
        "left",
    )


def select_model(
    transactions: DataFrame,
    history: DataFrame,
    validation_quarter: Quarter,
    model_path: str,
    candidates: Sequence[ModelCandidate] | None = None,
) -> DataFrame:
    """Train each candidate on events before `validation_quarter`; save the best by validation AUC.

    The following quarter is held out from model selection, so `test_auc` is an unbiased estimate.
    """
    spark = transactions.sparkSession
    candidates = candidates or default_candidates()
    input_df = transactions.select(
        "id", "is_fraud", "cc_num", "merchant", "state", *TRANSACTION_INPUT_COLUMNS
    )
    features_df = materialize(
        with_features_as_of(filter_labelled(with_card_history(input_df)), history)
    )
    train_df = _filter_before(features_df, validation_quarter.start)
    models = _run_in_parallel(
        spark,
        lambda candidate: FraudModel.train(
            train_df, candidate.inputs, candidate.classifier
        ),
        candidates,
    )

    holdout_df = _filter_quarter_range(
        features_df, validation_quarter, validation_quarter.following
    )
    scores = union_all(
        model.score(holdout_df).select(
            F.lit(index).alias("candidate"),
            quarter_index(EVENT_TIME).alias("quarter"),
            *_SCORE_COLUMNS,
        )
        for index, model in enumerate(models)
    )
    auc_df = roc_auc(scores, ["candidate", "quarter"])
    metrics = auc_df.groupBy("candidate").agg(
        F.expr(
            f"max(if(quarter = {validation_quarter.index}, roc_auc, NULL)) AS validation_auc"
        ),
        F.expr(
            f"max(if(quarter > {validation_quarter.index}, roc_auc, NULL)) AS test_auc"
        ),
    )
    report = materialize(
        _describe_candidates(spark, candidates).join(metrics, "candidate", "left")
    )
    best_index = (
        report.orderBy(F.desc_nulls_last("validation_auc"), "candidate")
        .first()
        .candidate
    )
    models[best_index].save(model_path)
    return report.withColumn("is_best", F.col("candidate") == best_index).drop(
        "candidate"
    )


def _filter_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.filter(F.col(EVENT_TIME) < timestamp_literal(cutoff))


def _filter_quarter_range(
    df: DataFrame, first_quarter: Quarter, last_quarter: Quarter | None = None
) -> DataFrame:
    end = (last_quarter or first_quarter).following.start
    return _filter_before(df, end).filter(
        F.col(EVENT_TIME) >= timestamp_literal(first_quarter.start)
    )


def _count_split_rows(df: DataFrame, quarters: Sequence[Quarter]) -> DataFrame:
    def build_split_counts(quarter: Quarter) -> Column:
        return F.struct(
            F.lit(quarter.label).alias("test_quarter"),
            F.expr(f"count_if(quarter < {quarter.index}) AS train_rows"),
            F.expr(
                f"count_if(quarter < {quarter.index} AND is_fraud = 1) AS train_frauds"
            ),
            F.expr(f"count_if(quarter = {quarter.index}) AS test_rows"),
            F.expr(
                f"count_if(quarter = {quarter.index} AND is_fraud = 1) AS test_frauds"
            ),
        )

    indexed_df = df.withColumn("quarter", quarter_index(EVENT_TIME))
    return indexed_df.agg(
        F.array(*map(build_split_counts, quarters)).alias("sizes")
    ).select(F.inline("sizes"))


def _describe_candidates(
    spark: SparkSession, candidates: Sequence[ModelCandidate]
) -> DataFrame:
    field_names = ("family", "setting", "feature_set")
    candidate_structs = [
        F.struct(*[F.lit(getattr(candidate, name)).alias(name) for name in field_names])
        for candidate in candidates
    ]
    return spark.tvf.posexplode(F.array(*candidate_structs)).selectExpr(
        "pos AS candidate", "col.*"
    )


def _run_in_parallel[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    with ThreadPoolExecutor(MAX_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
