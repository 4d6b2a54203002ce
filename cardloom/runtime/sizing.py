"""Cluster parallelism and size limits derived from the session configuration."""

import re

from pyspark.sql import SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks for a shuffle."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def get_scan_capacity_bytes(spark: SparkSession) -> int:
    """Return the number of file bytes the cluster can scan with one task per core."""
    bytes_per_task = _parse_byte_size(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    return bytes_per_task * spark.sparkContext.defaultParallelism


def _parse_byte_size(value: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
