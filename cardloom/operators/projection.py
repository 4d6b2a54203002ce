"""Projections that prepare DataFrames for downstream transformations and table writes."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.measures import checked_cast
from cardloom.functions.times import timestamp_literal
from cardloom.schemas import FIELDS, ColumnTypes, to_ddl

ROWS_PER_WRITER = 250_000


def with_pushdown_barrier(rows: DataFrame, column_name: str) -> DataFrame:
    """Block predicate pushdown so an expensive column is evaluated once. The data is unchanged.

    Spark pushes a filter below a projection by inlining the projection's expressions into it,
    which can parse one payload dozens of times. It does not push through a one-row generator.
    """
    return rows.withColumn(column_name, F.explode(F.array(column_name)))


def create_empty_df(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    return spark.range(0).select(
        F.inline(F.lit(None).cast(f"array<struct<{to_ddl(schema)}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def text_fields(rows: DataFrame) -> list[Column]:
    """Return expressions that cast the 22 fields to strings. Missing fields are null."""
    existing_cols = set(rows.columns)
    field_exprs = {
        name: f"`{name}`" if name in existing_cols else "NULL" for name in FIELDS
    }
    return [
        F.expr(f"CAST({expr} AS string) AS `{name}`")
        for name, expr in field_exprs.items()
    ]


def project_fields(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns, plus the 22 fields as strings, matching names case-sensitively."""
    selected_cols = {*keep, *FIELDS}
    # Spark resolves names case-insensitively, so rename other columns by position to avoid clashes.
    names = [
        name if name in selected_cols else f"_{index}"
        for index, name in enumerate(rows.columns)
    ]
    return rows.toDF(*names).select(*keep, *text_fields(rows))


def cast_to_schema(rows: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select and cast columns in `schema` order. Assumes all values fit their target types."""
    casts = [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    return rows.selectExpr(*casts)


def enforce_schema(rows: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Cast like `cast_to_schema`, but fail the job with the column name if a value does not fit."""
    current_types = dict(rows.dtypes)
    return rows.select(
        *[
            (
                name
                if current_types[name] == dtype
                else checked_cast(F.col(name), dtype, name)
            )
            for name, dtype in schema.items()
        ]
    )


def add_audit_columns(
    rows: DataFrame,
    last_id: int,
    written_at: str | None,
    now: datetime,
    expected_rows: int = 0,
) -> DataFrame:
    """Assign each row an `id` above `last_id` and set the `written_at` column, if given, to `now`.

    Rows are hash-partitioned evenly, with the partition count derived from `expected_rows`. Ids are
    interleaved across partitions to minimize gaps. A recomputed task gets the same rows and ids.
    """
    num_partitions = max(ceil(expected_rows / ROWS_PER_WRITER), 1)
    repartitioned_df = rows.repartition(num_partitions, *rows.columns)
    partition_id = F.spark_partition_id().cast("bigint")
    row_index = F.monotonically_increasing_id() - F.shiftleft(partition_id, 33)
    timestamp_cols = {written_at: timestamp_literal(now)} if written_at else {}
    return repartitioned_df.withColumns(
        {
            "id": row_index * num_partitions + partition_id + (last_id + 1),
            **timestamp_cols,
        }
    )
