"""Merchant fraud-rate rankings and point-of-compromise analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions import measures
from cardloom.operators.totals import totals
from cardloom.scaling.joins import join_skewed
from cardloom.schemas import EVENT_TIME, HAS_CARD_AND_TIME


def rank_merchants_by_fraud_rate(
    transactions: DataFrame, top_n: int = 10, min_labelled: int = 10
) -> DataFrame:
    """Return the `top_n` merchants by fraud rate in each category.

    Merchants with fewer than `min_labelled` labelled rows are excluded. Spark also applies the
    rank limit before the shuffle, so large categories remain cheap to rank.
    """
    merchant_totals = totals(
        transactions.filter("merchant IS NOT NULL"), ["category", "merchant"]
    )
    fraud_rates = merchant_totals.filter(
        F.col("is_fraud_count") >= min_labelled
    ).select(
        "category",
        "merchant",
        measures.total_transactions(),
        F.col("is_fraud_count").alias("labelled_rows"),
        measures.fraud_count(),
        measures.fraud_rate_labelled().cast("decimal(10,4)").alias("fraud_rate"),
    )
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("fraud_rate"), F.desc("labelled_rows"), "merchant"
    )
    rank = F.row_number().over(rank_window).alias("risk_rank")
    return fraud_rates.select("category", rank, *fraud_rates.columns[1:]).filter(
        F.col("risk_rank") <= top_n
    )


def find_points_of_compromise(
    transactions: DataFrame, lookback: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find merchants where cards were used in the `lookback` period before their first fraud."""
    events = transactions.filter(HAS_CARD_AND_TIME)
    first_frauds = (
        events.filter("is_fraud = 1")
        .groupBy("cc_num")
        .agg(F.min(EVENT_TIME).alias("first_fraud"))
    )
    visits = events.filter("merchant <> ''").select(
        "id", "cc_num", "merchant", EVENT_TIME
    )
    visited_at = F.col(EVENT_TIME)
    first_fraud_at = F.col("first_fraud")
    is_exposed = (visited_at >= first_fraud_at - F.lit(lookback)) & (
        visited_at < first_fraud_at
    )
    return (
        join_skewed(visits, first_frauds, ["cc_num"], "left")
        .groupBy("merchant", "cc_num")
        .agg(F.bool_or(is_exposed).alias("exposed"))
        .groupBy("merchant")
        .agg(
            F.count_if("exposed").alias("exposed_cards"),
            F.count("*").alias("all_cards"),
        )
        .filter("exposed_cards > 0")
        .withColumn("exposed_share", F.expr("exposed_cards / all_cards"))
    )
