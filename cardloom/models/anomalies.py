"""Unsupervised histogram-based outlier scores (HBOS; Goldstein and Dengel, 2012)."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.analytics.cards import with_card_history
from cardloom.functions.geo import DEGREES_FROM_HOME
from cardloom.models.classifier import TRANSACTION_INPUT_COLUMNS
from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import join_dimension
from cardloom.schemas import EVENT_TIME

# The binning expression for each feature. Log scaling keeps the number of bins to a few dozen.
FEATURE_BINS = {
    "amount": "floor(2 * signum(amt) * ln(1 + abs(amt)))",
    "amount_for_card": "floor(ln(abs(amt_ratio) + 0.001))",
    "hour": f"hour({EVENT_TIME}) div 3",
    "distance": f"floor(ln(1 + {DEGREES_FROM_HOME}))",
    "pause": "floor(ln(1 + seconds_since_previous) / 2)",
}


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Score each row by how rare its feature values are in its category; higher is more anomalous.

    Each feature contributes ln(count of the most frequent bin / count of this row's bin), or zero
    if it is null. `main_reason` is the top contributing feature. `is_fraud` is only passed through.
    """
    inputs = transactions.select(
        "id", "is_fraud", "cc_num", "merchant", *TRANSACTION_INPUT_COLUMNS
    )
    binned = materialize(
        with_card_history(inputs).selectExpr(
            "id",
            "is_fraud",
            "category",
            *[f"int({sql}) AS {name}" for name, sql in FEATURE_BINS.items()],
        )
    )
    surprisals = {
        name: F.zeroifnull(F.try_element_at(f"{name}_surprise", name))
        for name in FEATURE_BINS
    }
    top_contributor = F.greatest(
        *[
            F.struct(surprisal.alias("surprise"), F.lit(name).alias("trait"))
            for name, surprisal in surprisals.items()
        ]
    )
    return join_dimension(
        binned, _surprisal_by_bin(binned), ["category"], "left"
    ).select(
        "id",
        "is_fraud",
        reduce(add, surprisals.values()).alias("anomaly_score"),
        F.when(top_contributor["surprise"] > 0, top_contributor["trait"]).alias(
            "main_reason"
        ),
    )


def _surprisal_by_bin(binned: DataFrame) -> DataFrame:
    """Return one row per category, with a bin-to-surprisal map in each `<feature>_surprise`."""
    histograms = (
        binned.unpivot("category", list(FEATURE_BINS), "trait", "band")
        .filter("band IS NOT NULL")
        .groupBy("category", "trait", "band")
        .count()
    )
    max_bin_count = F.max("count").over(Window.partitionBy("category", "trait"))
    entries = histograms.withColumn(
        "entry", F.struct("band", F.log(max_bin_count / F.col("count")))
    )

    def build_surprisal_map(feature: str) -> Column:
        feature_entries = F.collect_list(
            F.when(F.col("trait") == feature, F.col("entry"))
        )
        return F.map_from_entries(feature_entries).alias(f"{feature}_surprise")

    return entries.groupBy("category").agg(*map(build_surprisal_map, FEATURE_BINS))
