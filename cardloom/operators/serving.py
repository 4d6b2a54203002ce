"""Feature serving queries over the cumulative snapshots.

Strings sort by code point with nulls last, and `id` breaks ties, so results are deterministic.
Stored strings are never trimmed or case-normalized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.times import epoch_micros, format_iso_timestamp
from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import join_dimension
from cardloom.scaling.sequences import (
    running_sum,
    with_running_aggregates,
    with_row_number,
)
from cardloom.schemas import CUMULATIVE, GROUP

DEFAULT_LIMIT = 500
MAX_LIMIT = 5000
PREVIEW_ROWS = 20

_FILTER_COLUMNS = ("quarter_filter", "state_filter")


def filter_by_state(history: DataFrame, state: str) -> DataFrame:
    """Filter by state. Only the argument is upper-cased, so a stored 'ca' never matches."""
    return history.filter(F.col("state") == state.upper())


def filter_features(
    history: DataFrame, quarter: str | None = None, state: str | None = None
) -> DataFrame:
    """Filter all snapshot versions by quarter label and state. None or '' disables a filter."""
    if quarter:
        history = history.filter(F.col("quarter_label") == quarter)
    return filter_by_state(history, state) if state else history


def get_recent_features(history: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the `limit` most recent rows, numbered by `row_no`."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be from 0 to {MAX_LIMIT}, not {limit}")
    recent_df = (
        history.withColumn("rank", _newest_first_sort_key())
        .orderBy("rank")
        .limit(limit)
    )
    page_df = recent_df.agg(
        F.sort_array(
            F.collect_list(F.struct("rank", *CUMULATIVE.served_columns))
        ).alias("rows")
    )
    numbered_df = page_df.select(F.posexplode("rows").alias("place", "row"))
    return numbered_df.selectExpr("place + 1 AS row_no", "row.*").drop("rank")


def lookup_features(
    history: DataFrame,
    quarter: str | None = None,
    state: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Filter the snapshot history and return the most recent matching rows."""
    return get_recent_features(filter_features(history, quarter, state), limit)


def get_latest_run_time(history: DataFrame) -> DataFrame:
    return history.agg(F.max("batch_run_ts").alias("latest_run_ts"))


def get_latest_snapshot(history: DataFrame) -> DataFrame:
    """Return all rows with the latest run timestamp, regardless of quarter label."""
    return history.filter(
        F.col("batch_run_ts") == get_latest_run_time(history).scalar()
    )


def sort_snapshots(history: DataFrame) -> DataFrame:
    """Add a `row_no` within each run, ordered by category and state, and drop `id`."""
    ranked_df = history.withColumn("rank", F.struct(*_nulls_last(GROUP), "id"))
    numbered_df = with_row_number(ranked_df, ["batch_run_ts"], ["rank"], "row_no")
    return numbered_df.select(F.col("row_no").cast("int"), *CUMULATIVE.served_columns)


def get_latest_features(history: DataFrame) -> DataFrame:
    """Return the full latest snapshot, sorted by category and state."""
    return sort_snapshots(get_latest_snapshot(history)).orderBy("row_no")


def preview_features(
    features: DataFrame, keys: Sequence[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    return features.orderBy(*map(F.asc_nulls_last, keys)).limit(num_rows)


def build_json_response(result_df: DataFrame, with_quarter: bool = False) -> DataFrame:
    """Serialize numbered rows as one JSON `document` with `count`, `data` and optional `quarter`."""
    entry = F.struct("row_no", F.struct(*CUMULATIVE.served_columns).alias("row"))
    aggregated_df = result_df.withColumn(
        "batch_run_ts", format_iso_timestamp("batch_run_ts")
    ).agg(
        F.count("*").alias("count"),
        F.sort_array(F.collect_list(entry))["row"].alias("data"),
    )
    quarter = (
        F.get("data", 0)["quarter_label"]
        if with_quarter
        else F.lit(None).cast("string")
    )
    json_keys = ["quarter", "count", "data"] if with_quarter else ["count", "data"]
    return aggregated_df.withColumn("quarter", quarter).select(
        F.col("quarter").alias("latest_quarter"),
        F.col("count").alias("row_count"),
        F.to_json(F.struct(*json_keys), {"ignoreNullFields": "false"}).alias(
            "document"
        ),
    )


def replay_lookup_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Summarise each logged lookup's result, using the snapshots available at request time.

    The lookup index holds the rows matching each filter pair, newest first. A result is a contiguous
    range of those rows, so it can be summarised from the running totals at its boundaries. Each
    request is joined to those two rows instead of the thousands that it may match.
    """
    normalized_requests = requests.distinct().selectExpr(
        "request_id",
        "requested_at",
        "coalesce(quarter_arg, '') AS quarter_filter",
        "coalesce(upper(state_arg), '') AS state_filter",
        f"coalesce(limit_arg, {DEFAULT_LIMIT}) AS wanted",
        f"coalesce(limit_arg, {DEFAULT_LIMIT}) BETWEEN 0 AND {MAX_LIMIT} AS accepted",
    )
    lookup_index = materialize(_build_lookup_index(history))
    as_of_condition = F.expr("""
        accepted AND wanted > 0 AND newest_run_ts <= requested_at
        AND (superseded_at IS NULL OR requested_at < superseded_at)""")
    range_starts = join_dimension(
        normalized_requests,
        _get_run_offsets(lookup_index),
        _FILTER_COLUMNS,
        "left",
        as_of_condition,
    )
    range_ends = lookup_index.selectExpr(
        *_FILTER_COLUMNS,
        "rows_before + 1 AS end_rows",
        "volume_before + coalesce(total_transactions, 0) AS end_volume",
        "volumes_before + int(total_transactions IS NOT NULL) AS end_volumes",
        "batch_run_ts AS oldest_run_ts",
    )
    request_ranges = range_starts.withColumn(
        "end_rows", F.expr("least(start_rows + wanted, listing_rows)")
    )
    return join_dimension(
        request_ranges, range_ends, [*_FILTER_COLUMNS, "end_rows"], "left"
    ).selectExpr(
        "request_id",
        "if(accepted, 'ok', 'refused') AS status",
        "if(accepted, coalesce(end_rows - start_rows, 0), NULL) AS row_count",
        "newest_run_ts",
        "oldest_run_ts",
        "if(end_volumes > start_volumes, end_volume - start_volume, NULL) AS total_transactions",
    )


def _build_lookup_index(history: DataFrame) -> DataFrame:
    """Index each row by its matching filter pairs (up to four), with exclusive running totals."""

    def explode_filter_values(column_name: str) -> Column:
        return F.explode(
            F.array_distinct(F.array(F.lit(""), F.coalesce(column_name, F.lit(""))))
        )

    entries = (
        history.withColumn("quarter_filter", explode_filter_values("quarter_label"))
        .withColumn("state_filter", explode_filter_values("state"))
        .select(
            *_FILTER_COLUMNS,
            "batch_run_ts",
            "total_transactions",
            _newest_first_sort_key().alias("rank"),
        )
    )
    running_totals = {
        "rows_before": running_sum(F.lit(1)),
        "volume_before": running_sum(F.col("total_transactions")),
        "volumes_before": running_sum(F.expr("int(total_transactions IS NOT NULL)")),
    }
    return (
        with_running_aggregates(entries, _FILTER_COLUMNS, ["rank"], running_totals)
        .fillna(0, list(running_totals))
        .drop("rank")
    )


def _get_run_offsets(lookup_index: DataFrame) -> DataFrame:
    """Return each run's start offsets and the time it was superseded, per filter pair."""
    runs = lookup_index.groupBy(
        *_FILTER_COLUMNS, F.col("batch_run_ts").alias("newest_run_ts")
    ).agg(
        F.count("*").alias("run_rows"),
        F.min("rows_before").alias("start_rows"),
        F.min_by("volume_before", "rows_before").alias("start_volume"),
        F.min("volumes_before").alias("start_volumes"),
    )
    filter_window = Window.partitionBy(*_FILTER_COLUMNS)
    return runs.withColumns(
        {
            "superseded_at": F.lead("newest_run_ts").over(
                filter_window.orderBy("newest_run_ts")
            ),
            "listing_rows": F.sum("run_rows").over(filter_window),
        }
    )


def _newest_first_sort_key() -> Column:
    run_time_desc = F.negative(epoch_micros("batch_run_ts")).alias("age")
    return F.struct(run_time_desc, "quarter_label", *_nulls_last(GROUP), "id")


def _nulls_last(columns: Sequence[str]) -> list[Column | str]:
    return [
        sort_key
        for name in columns
        for sort_key in (F.isnull(name).alias(f"no_{name}"), name)
    ]
