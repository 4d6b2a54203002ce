"""Skew-resistant window aggregates that spread each hot key across multiple tasks.

Non-hot keys use a regular window. Rows with hot keys are range-partitioned into slices by sort
order. Each slice is aggregated in its own window, then combined with a one-row summary of the
preceding slices. A slice boundary can fall between any two rows, so even a key whose rows all share
one timestamp is split. Results do not depend on where the boundaries fall.

The input is read more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import HotKeys, join_null_safe

_SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate of `value` whose partial results over two row ranges can be combined."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add each aggregate over the preceding rows of the same key; it is null on a key's first row.

    `order_cols` are sorted ascending and must uniquely identify each row within a key.
    """
    hot_keys = HotKeys.find(df, keys)
    non_hot_df = df.filter(~hot_keys.is_hot()).withColumns(
        _aggregate_over_window(aggregates, _preceding_rows_window(keys, order_cols))
    )
    if not hot_keys.hashes:
        return non_hot_df
    return non_hot_df.unionByName(
        _with_sliced_running_aggregates(
            df.filter(hot_keys.is_hot()), hot_keys, order_cols, aggregates
        )
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with the `order_cols` and `columns` of the key's preceding row."""
    previous_row = running_max(F.struct(*order_cols, *columns))
    return with_running_aggregates(df, keys, order_cols, {"previous": previous_row})


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    counted_df = with_running_aggregates(
        df, keys, order_cols, {output_col: running_sum(F.lit(1))}
    )
    return counted_df.withColumn(output_col, F.zeroifnull(output_col) + 1)


def with_lagged_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lags: Mapping[str, int],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add `<aggregate>_<lag>` columns that aggregate the key's rows at or before `time_col - lag`.

    `time_col` must be a non-null integer column and `id` must be unique. Subtracting the results
    for two lags gives a sliding window whose cost is independent of the number of rows in it.
    """
    time_window = Window.partitionBy(*keys).orderBy(time_col)
    lagged_exprs = {}
    for lag_name, lag in lags.items():
        agg_exprs = _aggregate_over_window(
            aggregates, time_window.rangeBetween(Window.unboundedPreceding, -lag)
        )
        lagged_exprs |= {f"{name}_{lag_name}": expr for name, expr in agg_exprs.items()}

    hot_keys = HotKeys.find(df, keys)
    non_hot_df = df.filter(~hot_keys.is_hot()).withColumns(lagged_exprs)
    if not hot_keys.hashes:
        return non_hot_df
    return non_hot_df.unionByName(
        _with_sliced_lagged_aggregates(
            df.filter(hot_keys.is_hot()), hot_keys, time_col, lags, aggregates
        )
    )


def _with_sliced_running_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Materialize so that the window and the summaries see the same slice boundaries.
    partitioned_df = df.repartitionByRange(hot_keys.pieces, *hot_keys.keys, *order_cols)
    sliced_df = materialize(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))
    slice_keys = [*hot_keys.keys, _SLICE]

    summaries_df = sliced_df.groupBy(*slice_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_slices = _preceding_rows_window(hot_keys.keys, [_SLICE])
    prefix_aggs_df = summaries_df.select(
        *slice_keys,
        *[
            agg.aggregate(name).over(preceding_slices).alias(f"_{name}")
            for name, agg in aggregates.items()
        ],
    )
    windowed_df = sliced_df.repartitionById(hot_keys.pieces, _SLICE).withColumns(
        _aggregate_over_window(
            aggregates, _preceding_rows_window(slice_keys, order_cols)
        )
    )
    # Safe to broadcast: the summary count is at most slices plus hot keys, for any input size.
    return join_null_safe(
        windowed_df, F.broadcast(prefix_aggs_df), slice_keys, "left"
    ).select(
        *df.columns,
        *[
            agg.combine(F.col(f"_{name}"), F.col(name)).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def _with_sliced_lagged_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    time_col: str,
    lags: Mapping[str, int],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute `with_lagged_aggregates` for hot keys in a single time-ordered scan.

    Each row is exploded into one event per lag, shifted by that lag, to contribute its values. One
    more event at its original time, sorted after all contributions at that time, reads the results.
    """
    delays = F.array(*[F.lit(lag).cast("bigint") for lag in (*lags.values(), 0)])
    events_df = df.select("*", F.posexplode(delays).alias("_role", "_delay"))
    events_df = events_df.withColumn("_at", F.col(time_col) + F.col("_delay")).drop(
        "_delay"
    )
    lagged_aggregates = {
        f"{name}_{lag_name}": agg._replace(
            value=F.when(F.expr(f"_role = {lag_index}"), agg.value)
        )
        for lag_index, lag_name in enumerate(lags)
        for name, agg in aggregates.items()
    }
    aggregated_df = _with_sliced_running_aggregates(
        events_df, hot_keys, ["_at", "_role", "id"], lagged_aggregates
    )
    return aggregated_df.filter(F.col("_role") == len(lags)).drop("_role", "_at")


def _preceding_rows_window(
    keys: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_over_window(
    aggregates: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggregates.items()
    }
