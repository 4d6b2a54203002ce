"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

What is written there outlives any executor, so it is a safe place to cut a long lineage.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cardloom.runtime.folders import Folder, TempFolder

_scope: ContextVar[TempFolder | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, invalidating DataFrames built on them.

    Outside a scope, results remain in `cardloom-<application id>`, as callers may still read them.
    """
    folder = TempFolder(_get_scratch_root(spark), "cardloom")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_dir = f"cardloom-{spark.sparkContext.applicationId}"
    folder = _scope.get() or _get_scratch_root(spark).child(app_dir)
    return folder.child(f"{prefix}-{uuid4().hex[:12]}").path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed only once."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with an aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, agg_expr.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse within the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _get_scratch_root(spark: SparkSession) -> Folder:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, checkpoint_dir or tempfile.gettempdir())
