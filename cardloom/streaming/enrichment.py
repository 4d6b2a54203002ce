"""Streaming jobs that enrich or score each valid message and append it to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardloom.models.classifier import FraudModel
from cardloom.operators.validation import validate_messages
from cardloom.operators.versions import with_latest_features
from cardloom.schemas import (
    CUMULATIVE,
    GROUP,
    MESSAGE_POSITION,
    PROFILE_A,
    TRANSACTION_KEY,
)
from cardloom.sources.tables import FolderTable, Table
from cardloom.streaming.runner import start_stream

_ID_COLUMNS = {**dict.fromkeys(MESSAGE_POSITION, "bigint"), TRANSACTION_KEY: "string"}


def enriched_table(spark: SparkSession, path: str) -> FolderTable:
    feature_columns = {
        name: CUMULATIVE.columns[name]
        for name in ("batch_run_ts", "avg_amt", "fraud_rate")
    }
    columns = {
        **_ID_COLUMNS,
        "amt": PROFILE_A.types["amt"],
        **feature_columns,
        "amt_ratio": "double",
    }
    return FolderTable(spark, path, columns).create()


def start_enrichment(
    messages: DataFrame,
    snapshots: Table,
    output: FolderTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich messages with the latest features. A new snapshot applies from the next micro-batch."""

    def write_batch(batch_df: DataFrame, commit_name: str) -> None:
        output.append(with_latest_features(batch_df, snapshots.read()), commit_name)

    valid_df = (
        validate_messages(messages).filter("valid").select(*_ID_COLUMNS, *GROUP, "amt")
    )
    return start_stream(valid_df, checkpoint, write_batch, interval)


def scores_table(spark: SparkSession, path: str) -> FolderTable:
    columns = {**_ID_COLUMNS, "is_fraud": "smallint", "score": "double"}
    return FolderTable(spark, path, columns).create()


def start_scoring(
    messages: DataFrame,
    model_path: str,
    output: FolderTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each valid message with a saved model, which must use only the message's own fields."""
    scored_df = FraudModel.load(model_path).score(
        validate_messages(messages).filter("valid")
    )
    return start_stream(
        scored_df.select(*output.columns), checkpoint, output.append, interval
    )
