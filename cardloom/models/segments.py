"""Behavioural segmentation of cards using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.times import is_night
from cardloom.runtime.scratch import materialize
from cardloom.schemas import EVENT_TIME, HAS_CARD_AND_TIME

CLUSTERING_FEATURES = ("log_count", "log_amt", "night_share")

# Restart k-means with a new seed if it leaves a cluster empty or too much variance unexplained.
_MAX_INITIALIZATIONS = 5
_TARGET_UNEXPLAINED_VARIANCE = 0.45
# A smaller standard deviation is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def segment_cards(transactions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each card's activity, amount and night-share features, and its cluster `segment`."""
    # Sum the logs as decimals so identical cards get identical means regardless of row order.
    log_amt = F.sum(F.log1p("amt").cast("decimal(18,15)")).cast("double") / F.count("*")
    cards = materialize(
        transactions.filter(f"{HAS_CARD_AND_TIME} AND amt > 0")
        .groupBy("cc_num")
        .agg(
            F.log(F.count("*")).alias("log_count"),
            log_amt.alias("log_amt"),
            F.avg(is_night(EVENT_TIME).cast("int")).alias("night_share"),
        )
    )
    card_count, *moments = cards.agg(
        F.count("*"),
        *[
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in CLUSTERING_FEATURES
        ],
    ).first()
    standardised = [
        (F.col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(CLUSTERING_FEATURES, moments)
        if card_count and stddev > _MIN_SPREAD
    ]
    if not standardised:
        return cards.withColumn("segment", F.lit(0))
    card_vectors = cards.withColumn("features", array_to_vector(F.array(*standardised)))
    model = _fit_best_kmeans(
        card_vectors, num_segments, total_variance=card_count * len(standardised)
    )
    return model.transform(card_vectors).drop("features")


def _fit_best_kmeans(
    card_vectors: DataFrame, num_segments: int, total_variance: float
) -> KMeansModel:
    candidates = []
    for seed in range(_MAX_INITIALIZATIONS):
        kmeans = KMeans(k=num_segments, seed=seed, initSteps=2 + seed, tol=0.02)
        model = kmeans.setPredictionCol("segment").fit(card_vectors)
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_variance = model.summary.trainingCost / total_variance
        candidates.append(((num_empty_clusters, unexplained_variance), model))
        if (
            not num_empty_clusters
            and unexplained_variance <= _TARGET_UNEXPLAINED_VARIANCE
        ):
            break
    return min(candidates, key=lambda candidate: candidate[0])[1]
