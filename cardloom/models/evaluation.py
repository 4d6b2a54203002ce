"""Binary classification metrics for a fraud `score`. Only rows labelled 0 or 1 are evaluated.

`keys` are the grouping columns that identify each rule or model. Scores are not binned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.models.classifier import filter_labelled
from cardloom.operators.versions import with_features_as_of
from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import join_dimension
from cardloom.scaling.sequences import running_sum, with_running_aggregates
from cardloom.schemas import EVENT_TIME, GROUP

_CLASSES = ("frauds", "others")


def roc_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per key. Tied fraud/non-fraud pairs count as half."""
    concordant_pairs = F.sum(F.expr("frauds * (lower_others + others / 2)"))
    total_pairs = F.sum("frauds").cast("double") * F.sum("others")
    label_counts = _with_lower_score_counts(_count_labels_by_score(scored, keys), keys)
    return label_counts.groupBy(*keys).agg(
        F.try_divide(concordant_pairs, total_pairs).alias("roc_auc")
    )


def compute_threshold_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision and recall of `score >= threshold` for each key and distinct score."""
    label_counts = _count_labels_by_score(scored, keys)
    totals = label_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(f"all_{name}") for name in _CLASSES]
    )
    alert_counts = join_dimension(
        _with_lower_score_counts(label_counts, keys), totals, keys
    ).selectExpr(
        *keys,
        "score AS threshold",
        "all_frauds - lower_frauds + all_others - lower_others AS flagged",
        "all_frauds - lower_frauds AS caught",
        "all_frauds",
    )
    return alert_counts.selectExpr(
        "* EXCEPT (all_frauds)",
        "caught / flagged AS alert_precision",
        "try_divide(caught, all_frauds) AS alert_recall",
    )


def compute_served_rate_curve(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Run `compute_threshold_curve` on the fraud rate served as of each transaction's time."""
    labelled = filter_labelled(transactions).select(
        "id", EVENT_TIME, *GROUP, "is_fraud"
    )
    scored = with_features_as_of(labelled, history).selectExpr(
        "'served_rate' AS rule", "fraud_rate AS score", "is_fraud"
    )
    return compute_threshold_curve(scored, ["rule"]).drop("rule")


def _count_labels_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        filter_labelled(scored)
        .filter("score IS NOT NULL")
        .groupBy(*keys, "score")
        .agg(
            F.expr("count_if(is_fraud = 1) AS frauds"),
            F.expr("count_if(is_fraud = 0) AS others"),
        )
    )


def _with_lower_score_counts(label_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_sums = {f"lower_{name}": running_sum(F.col(name)) for name in _CLASSES}
    return with_running_aggregates(label_counts, keys, ["score"], running_sums).fillna(
        0, list(running_sums)
    )
