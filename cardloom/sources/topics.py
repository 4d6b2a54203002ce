"""Parquet and Kafka topics. Both stream (msg_partition, msg_offset, published_at, payload)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.times import timestamp_literal, utc_now
from cardloom.schemas import MESSAGE_POSITION, MESSAGES
from cardloom.sources.tables import FolderTable


class Topic(Protocol):
    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset. The query's checkpoint tracks progress.

        Each micro-batch is repartitioned evenly across tasks, regardless of topic partition skew.
        """

    def publish(
        self, messages_df: DataFrame, order_cols: Sequence[str], commit_name: str
    ) -> None:
        """Publish each row's `payload` as one unkeyed message, sorted by `order_cols`."""


class FolderTopic(FolderTable):
    """A Parquet-backed topic. Publishing is atomic and idempotent per commit name."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MESSAGES)

    def stream(self) -> DataFrame:
        return super().stream().repartition(*MESSAGE_POSITION)

    def publish(
        self, messages_df: DataFrame, order_cols: Sequence[str], commit_name: str
    ) -> None:
        """Append messages with offsets that follow the global sort order but may have gaps."""
        last_offset = self.create().read().agg(F.max("msg_offset")).first()[0]
        next_offset = 0 if last_offset is None else last_offset + 1
        records_df = (
            messages_df.select(*order_cols, "payload")
            .orderBy(*order_cols)
            .select(
                F.lit(0).alias("msg_partition"),
                (F.monotonically_increasing_id() + next_offset).alias("msg_offset"),
                timestamp_literal(utc_now()).alias("published_at"),
                "payload",
            )
        )
        self.append(records_df, commit_name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` connector; `options` are passed to it."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self) -> DataFrame:
        read_options = {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self._settings(),
        }
        records_df = (
            self.spark.readStream.format("kafka").options(**read_options).load()
        )
        return from_kafka_records(records_df).repartition(*MESSAGE_POSITION)

    def publish(
        self, messages_df: DataFrame, order_cols: Sequence[str], commit_name: str
    ) -> None:
        """Publish with at-least-once delivery. Each task sends its Spark partition in order."""
        values_df = messages_df.orderBy(*order_cols).select(
            F.col("payload").alias("value")
        )
        values_df.write.format("kafka").options(
            topic=self.topic, **self._settings()
        ).save()

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema. Invalid UTF-8 yields a null payload."""
    return records_df.selectExpr(
        "CAST(`partition` AS bigint) AS msg_partition",
        "`offset` AS msg_offset",
        "timestampadd(MICROSECOND, unix_micros(`timestamp`), TIMESTAMP_NTZ '1970-01-01')"
        " AS published_at",
        "try_validate_utf8(CAST(value AS string)) AS payload",
    )
