"""Group summaries that use map-side partial aggregation, so hot keys do not skew the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.schemas import ColumnTypes

AMOUNT_AND_LABEL = ("amt", "is_fraud")

# Schema of the default `totals` aggregates, for tables that persist them.
TOTALS_COLUMNS: ColumnTypes = {
    "row_count": "bigint",
    "amt_sum": "decimal(22,2)",
    "amt_count": "bigint",
    "is_fraud_sum": "bigint",
    "is_fraud_count": "bigint",
}


def total_aggregates(columns: Sequence[str] = AMOUNT_AND_LABEL) -> list[Column]:
    """Build aggregates for `row_count` and for each column's `<name>_sum` and `<name>_count`."""
    agg_exprs = [
        f"{func}(`{name}`) AS {name}_{func}"
        for name in columns
        for func in ("sum", "count")
    ]
    return [F.expr(aggregate) for aggregate in ("count(1) AS row_count", *agg_exprs)]


def totals(
    df: DataFrame,
    keys: Sequence[Column | str],
    columns: Sequence[str] = AMOUNT_AND_LABEL,
) -> DataFrame:
    """Compute sums and counts per group. Unlike means and rates, these are additive."""
    return df.groupBy(*keys).agg(*total_aggregates(columns))


def sum_aggregates(columns: Sequence[str] = tuple(TOTALS_COLUMNS)) -> list[Column]:
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def merge_totals(partial_totals: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Merge partial `totals` computed over disjoint sets of rows."""
    return partial_totals.groupBy(*keys).agg(*sum_aggregates())


def select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column] = F.max_by,
    having: Column | None = None,
) -> DataFrame:
    """Return the last row per key by `order_by`, or the first with `agg_func=F.min_by`.

    Null keys form their own group. `having` filters groups by an aggregate condition, as in SQL.
    """
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_best")
    if having is None:
        aggregated_df = df.groupBy(*keys).agg(selected_row)
    else:
        aggregated_df = (
            df.groupBy(*keys)
            .agg(selected_row, having.alias("_wanted"))
            .filter("_wanted")
        )
    return aggregated_df.select(*keys, "_best.*").select(*df.columns)
