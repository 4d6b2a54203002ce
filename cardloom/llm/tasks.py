"""Helpers for running NumPy code in Spark tasks on size-limited slices of text."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import cardloom
from cardloom.llm.arrays import lengths_to_offsets, run_offsets

SLICE_BYTES = 1 << 20
# Minimum size counted per row, which caps the number of rows in a slice.
ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def as_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of at most `max_bytes`, not counting a slice's last row."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_size(
    row_bytes: np.ndarray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    boundaries = run_offsets(
        lengths_to_offsets(np.maximum(row_bytes, ROW_BYTES))[:-1] // max_bytes
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def with_text_fields(
    docs: DataFrame,
    func: Callable[[pa.StringArray], pa.StructArray],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from `text`, replacing any with the same names.

    Only the text is sent to Python workers. Other columns stay in the JVM, and there is no shuffle.
    """

    def compute_in_slices(batch: pa.Array) -> pa.Array:
        slices = (
            batch[rows].cast(pa.string()) for rows in slice_texts(batch, slice_bytes)
        )
        return pa.concat_arrays([func(texts) for texts in slices])

    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and run it twice.
    udf = make_arrow_udf(
        docs.sparkSession, compute_in_slices, schema
    ).asNondeterministic()
    temp_col = f"fields_{uuid4().hex}"
    new_cols = {name: F.col(temp_col)[name] for name in udf.returnType.names}
    return (
        docs.withColumn(temp_col, udf(as_text("text")))
        .withColumns(new_cols)
        .drop(temp_col)
    )


def filter_rows(
    docs: DataFrame,
    required_cols: Sequence[str],
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter rows with `filter_func`, preserving the original columns.

    Columns not in `required_cols` are temporarily renamed to avoid name collisions.
    """
    temp_names = [
        name if name in required_cols else f"other_{n}"
        for n, name in enumerate(docs.columns)
    ]
    return filter_func(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Configure the session to run this package's code and wrap `func` in an `arrow_udf`."""
    _prepare_session(spark)
    return F.arrow_udf(func, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Configure the session to run this package's code and apply `func` with `mapInArrow`."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set, and add cardloom to the workers' PYTHONPATH.

    Batches are kept small because several copies of each are held outside the executor heap. The
    PYTHONPATH entry is only needed when cardloom runs from source without being installed.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    source_root = str(Path(cardloom.__file__).resolve().parents[1])
    if source_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, source_root])
