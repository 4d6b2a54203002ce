"""Exact percentiles of an integer column, computed without sorting or collecting the input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.scaling.joins import join_dimension

_BUCKET_BITS = 12


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per key, with a column for each requested percentile.

    Each percentile is the non-null value at rank ceil(n * percent / 100). The first pass builds a
    histogram with a bucket width of 4,096 to locate the bucket containing each target rank. The
    second pass counts individual values in those buckets only.
    """
    bucketed_df = df.filter(F.isnotnull(value_col)).select(
        *keys, value_col, F.shiftright(value_col, _BUCKET_BITS).alias("bucket")
    )
    histogram_df = bucketed_df.groupBy(*keys, "bucket").count()
    target_buckets_df = (
        histogram_df.withColumn("below", _count_preceding_rows(keys, "bucket"))
        .withColumn("total", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn(
            "position", F.expr("greatest((total * percent + 99) div 100, 1) - below")
        )
        .filter("position BETWEEN 1 AND `count`")
        .select(*keys, "bucket", "percent", "position")
    )
    percentiles_df = (
        join_dimension(bucketed_df, target_buckets_df, [*keys, "bucket"])
        .groupBy(*keys, "percent", "position", value_col)
        .count()
        .withColumn("below", _count_preceding_rows([*keys, "percent"], value_col))
        .filter("position - below BETWEEN 1 AND `count`")
    )
    return percentiles_df.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
            for name, percent in percentiles.items()
        ]
    )


def _count_preceding_rows(keys: Sequence[str], order_col: str) -> Column:
    return F.sum("count").over(Window.partitionBy(*keys).orderBy(order_col)) - F.col(
        "count"
    )
