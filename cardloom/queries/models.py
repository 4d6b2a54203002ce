"""Queries that train and evaluate models on stored transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardloom.functions.times import Quarter
from cardloom.models import (
    anomalies,
    evaluation,
    forecast,
    risk_factors,
    segments,
    training,
)
from cardloom.runtime.scratch import scratch_path
from cardloom.sources.dataset import read_table

TRAINING_CUTOFF = datetime(2024, 7, 1)


def fraud_rate_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision and recall at each threshold of the served fraud rate."""
    return evaluation.compute_served_rate_curve(
        *_read_store_and_history(spark, data_dir)
    )


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions from July 2024 onward with a model trained on earlier transactions."""
    model_path = scratch_path(spark, "model")
    scores_path = scratch_path(spark, "scores")
    transactions_df, history_df = _read_store_and_history(spark, data_dir)
    return training.train_and_score(
        transactions_df, history_df, TRAINING_CUTOFF, model_path, scores_path
    )


def fraud_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fraud model over 2024, retraining at the start of each quarter."""
    quarters = Quarter.parse("2024-Q1").through(Quarter.parse("2024-Q4"))
    transactions_df = read_table(spark, data_dir, "raw_transactions")
    return training.backtest(transactions_df, quarters, scratch_path(spark, "scores"))


def fraud_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model families, hyperparameters and feature sets on the last two quarters of 2024."""
    transactions_df, history_df = _read_store_and_history(spark, data_dir)
    validation_quarter = Quarter.containing(TRAINING_CUTOFF)
    return training.select_model(
        transactions_df, history_df, validation_quarter, scratch_path(spark, "model")
    )


def fraud_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of served fraud rate, amount, night hours and distance on fraud risk."""
    return risk_factors.fit_risk_factors(*_read_store_and_history(spark, data_dir))


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five segments by activity, typical amount and nighttime usage."""
    return segments.segment_cards(read_table(spark, data_dir, "raw_transactions"))


def category_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily transaction counts per category for 2024-Q4."""
    transactions_df = read_table(spark, data_dir, "raw_transactions")
    return forecast.forecast_volume(transactions_df, Quarter.parse("2024-Q4"))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's unsupervised anomaly score and its main contributing factor."""
    return anomalies.compute_anomaly_scores(
        read_table(spark, data_dir, "raw_transactions")
    )


def _read_store_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    transactions_df = read_table(spark, data_dir, "raw_transactions")
    return transactions_df, read_table(spark, data_dir, "feature_history")
