"""Queries that replay recorded data through streaming monitors, restarting them between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardloom.models.classifier import FraudModel
from cardloom.queries import sandbox
from cardloom.runtime.scratch import scratch_path
from cardloom.schemas import CUMULATIVE, EVENT_TIME, GROUP, PROFILE_A
from cardloom.sources.dataset import read_table
from cardloom.sources.tables import FolderTable
from cardloom.streaming import enrichment, monitors
from cardloom.streaming.replay import split_by_arrival_time, replay

# Starts a streaming query from an input stream and a checkpoint directory.
StreamStarter = Callable[[DataFrame, str], StreamingQuery]

_MONITORED_FIELDS = (EVENT_TIME, "cc_num", *GROUP, "amt", "is_fraud")


def stream_cumulative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update cumulative features per category and state as transactions are ingested."""
    table = monitors.live_features_table(spark, scratch_path(spark, "features"))
    _replay_store(
        spark,
        data_dir,
        lambda df, checkpoint: monitors.start_live_features(df, table, checkpoint),
    )
    return table.read()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a card made five or more transactions."""
    table = monitors.velocity_alerts_table(spark, scratch_path(spark, "alerts"))
    _replay_store(
        spark,
        data_dir,
        lambda df, checkpoint: monitors.start_velocity_alerts(df, table, checkpoint),
    )
    return table.read()


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's transactions with a maximum gap of 30 minutes."""
    table = monitors.card_sessions_table(spark, scratch_path(spark, "sessions"))
    _replay_store(
        spark,
        data_dir,
        lambda df, checkpoint: monitors.start_card_sessions(df, table, checkpoint),
    )
    return table.read()


def stream_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, spend and fraud per category and event hour after deduplication."""
    table = monitors.hourly_features_table(spark, scratch_path(spark, "hours"))
    _replay_topic(
        spark,
        data_dir,
        lambda df, checkpoint: monitors.start_hourly_features(df, table, checkpoint),
    )
    return table.read()


def stream_feature_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid message with the latest snapshot's features for its category and state."""
    history = sandbox.copy_history(spark, data_dir, CUMULATIVE)
    table = enrichment.enriched_table(spark, scratch_path(spark, "enriched"))
    _replay_topic(
        spark,
        data_dir,
        lambda df, checkpoint: enrichment.start_enrichment(
            df, history, table, checkpoint
        ),
    )
    return table.read()


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on stored transactions, save it, and score each valid message."""
    model_path = scratch_path(spark, "model")
    FraudModel.train(read_table(spark, data_dir, "raw_transactions")).save(model_path)
    table = enrichment.scores_table(spark, scratch_path(spark, "scores"))
    _replay_topic(
        spark,
        data_dir,
        lambda df, checkpoint: enrichment.start_scoring(
            df, model_path, table, checkpoint
        ),
    )
    return table.read()


def _replay_topic(spark: SparkSession, data_dir: str, start: StreamStarter) -> None:
    topic = sandbox.create_empty_topic(spark)
    checkpoint = scratch_path(spark, "position")
    batches = split_by_arrival_time(
        read_table(spark, data_dir, "topic_messages"), "published_at"
    )
    replay(batches, topic, lambda: start(topic.stream(), checkpoint))


def _replay_store(spark: SparkSession, data_dir: str, start: StreamStarter) -> None:
    columns = {name: PROFILE_A.types[name] for name in _MONITORED_FIELDS}
    source = FolderTable(spark, scratch_path(spark, "stored"), columns).create()
    checkpoint = scratch_path(spark, "position")
    batches = split_by_arrival_time(
        read_table(spark, data_dir, "raw_transactions"), "ingested_at"
    )
    replay(batches, source, lambda: start(source.stream(), checkpoint))
