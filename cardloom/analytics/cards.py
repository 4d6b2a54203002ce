"""Per-card behavioural features and anomaly detection.

The data can be heavily skewed: one card, such as a fleet card, may account for a large share of
all rows. Ordered operations therefore use `scaling.sequences` instead of a window partitioned
only by card.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions import measures
from cardloom.functions.geo import great_circle_km, is_valid_coordinate
from cardloom.functions.measures import MONEY_TOTAL_TYPE
from cardloom.functions.times import epoch_micros, to_micros, quarter_label
from cardloom.operators.totals import sum_aggregates, total_aggregates
from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import HotKeys
from cardloom.scaling.sequences import (
    RunningAggregate,
    running_max,
    running_sum,
    with_lagged_aggregates,
    with_running_aggregates,
    with_previous_row,
)
from cardloom.schemas import EVENT_TIME, HAS_CARD_AND_TIME

VELOCITY_WINDOWS = {
    "1h": timedelta(hours=1),
    "24h": timedelta(hours=24),
    "7d": timedelta(days=7),
}
ADDRESS_COLUMNS = ("street", "city", "state", "zip")

_CARD_KEY = ["cc_num"]
_EVENT_ORDER = ["instant", "id"]
_GAP_SECONDS = "(instant - previous.instant) / 1e6 AS gap_seconds"


def build_quarterly_profiles(transactions: DataFrame) -> DataFrame:
    """Summarise volume, spend, fraud, distinct counts and top category per card and quarter."""
    keys = ["cc_num", "event_quarter"]
    df = transactions.filter(HAS_CARD_AND_TIME)
    df = df.withColumn("event_quarter", quarter_label(EVENT_TIME))
    category_totals = df.groupBy(*keys, "category").agg(
        *total_aggregates(), F.max("amt").alias("max_amt")
    )
    category_sort_key = F.expr(
        "if(category IS NULL, NULL, struct(-row_count, category))"
    )
    profiles = category_totals.groupBy(*keys).agg(
        *sum_aggregates(),
        F.max("max_amt").alias("max_amt"),
        F.min_by("category", category_sort_key).alias("top_category"),
    )
    distinct_counts = df.groupBy(*keys).agg(
        F.count_distinct(F.col(EVENT_TIME).cast("date")).alias("active_days"),
        F.count_distinct("merchant").alias("merchant_count"),
    )
    return profiles.join(distinct_counts, keys).select(
        *keys,
        measures.total_transactions(),
        measures.total_amt(),
        "max_amt",
        measures.fraud_count(),
        "active_days",
        "merchant_count",
        "top_category",
    )


def compute_velocity_features(
    transactions: DataFrame, windows: Mapping[str, timedelta] = VELOCITY_WINDOWS
) -> DataFrame:
    """Compute per-card `count_<window>` and `amt_<window>` over each row's trailing windows.

    A window includes the current row and all rows with the same timestamp. Rows without a card
    number or event time get nulls.
    """
    lags = {
        "now": 0,
        **{name: to_micros(duration) for name, duration in windows.items()},
    }
    history = with_lagged_aggregates(
        _select_card_events(transactions, "amt"),
        _CARD_KEY,
        "instant",
        lags,
        _running_spend_aggregates(),
    )

    def delta_sql(measure: str, window: str) -> str:
        return f"({measure}_now - coalesce({measure}_{window}, 0))"

    features = history.selectExpr(
        "id",
        *[f"{delta_sql('rows', window)} AS count_{window}" for window in windows],
        *[
            f"CAST(if({delta_sql('priced', window)} > 0, {delta_sql('cents', window)} * 0.01, NULL)"
            f" AS {MONEY_TOTAL_TYPE}) AS amt_{window}"
            for window in windows
        ],
    )
    return features.unionByName(
        _filter_missing_card_or_time(transactions).select("id"),
        allowMissingColumns=True,
    )


def compute_history_features(
    transactions: DataFrame, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Compute features comparing each transaction with its card's strictly earlier transactions.

    Rows without a card number or event time are dropped.
    """
    events = _select_card_events(transactions, "amt", "merchant", *keep)
    aggregates = {**_running_spend_aggregates(), "last": running_max(F.col("instant"))}
    history = with_lagged_aggregates(
        events, _CARD_KEY, "instant", {"before": 1}, aggregates
    )

    join_keys = ["cc_num", "merchant"]
    first_visits = (
        events.filter("merchant IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.min("instant").alias("since"))
    )
    prior_avg_amt = measures.ratio(F.col("cents_before"), F.expr("100 * priced_before"))
    return (
        HotKeys.find(events, join_keys)
        .join(history, first_visits, "left")
        .select(
            *keep,
            F.zeroifnull("rows_before").alias("prior_count"),
            prior_avg_amt.alias("prior_avg_amt"),
            measures.ratio(F.col("amt"), prior_avg_amt).alias("amt_ratio"),
            F.expr("(instant - last_before) / 1e6 AS seconds_since_previous"),
            F.expr("instant = since AS new_merchant"),
        )
    )


def with_card_history(transactions: DataFrame) -> DataFrame:
    """Add the `compute_history_features` columns, null for rows without a card or event time."""
    enriched = compute_history_features(transactions, keep=transactions.columns)
    return enriched.unionByName(
        _filter_missing_card_or_time(transactions), allowMissingColumns=True
    )


def build_address_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history for each card.

    Consecutive transactions with the same address form one numbered validity period.
    """
    addresses = transactions.dropna(
        subset=["cc_num", EVENT_TIME, *ADDRESS_COLUMNS]
    ).select(
        "cc_num",
        F.col(EVENT_TIME).alias("since"),
        "id",
        F.struct(*ADDRESS_COLUMNS).alias("address"),
    )
    row_aggregates = {
        "previous": running_max(F.struct("since", "id", "address")),
        "position": running_sum(F.lit(1)),
    }
    address_changes = (
        with_running_aggregates(addresses, _CARD_KEY, ["since", "id"], row_aggregates)
        .filter("NOT address <=> previous.address")
        .selectExpr("cc_num", "coalesce(position, 0) AS position", "since", "address")
    )
    end_markers = addresses.groupBy("cc_num").agg(F.count("*").alias("position"))

    # Each boundary (an address change or the end of a card's rows) closes the previous period.
    boundaries = materialize(
        address_changes.unionByName(end_markers, allowMissingColumns=True)
    )
    boundary_aggregates = {
        "opening": running_max(F.struct("position", "since", "address")),
        "period_no": running_sum(F.lit(1)),
    }
    periods = with_running_aggregates(
        boundaries, _CARD_KEY, ["position"], boundary_aggregates
    ).filter("position > 0")
    return periods.selectExpr(
        "cc_num",
        "period_no",
        "opening.address.*",
        "opening.since AS valid_from",
        "since AS valid_to",
        "position - opening.position AS row_count",
    )


def detect_impossible_travel(
    transactions: DataFrame, min_km: float = 100.0, max_km_per_hour: float = 900.0
) -> DataFrame:
    """Find consecutive purchases on a card that are too far apart for the elapsed time."""
    geolocated = transactions.filter(
        is_valid_coordinate("merch_lat", "merch_long")
    ).withColumns(
        {
            "north": F.col("merch_lat").cast("double"),
            "east": F.col("merch_long").cast("double"),
        }
    )
    event_pairs = with_previous_row(
        _select_card_events(geolocated, "north", "east"),
        _CARD_KEY,
        _EVENT_ORDER,
        ["north", "east"],
    )
    distance = great_circle_km(
        *map(F.col, ("previous.north", "previous.east", "north", "east"))
    )
    with_distance = event_pairs.select(
        "id",
        F.col("previous.id").alias("previous_id"),
        "cc_num",
        distance.alias("distance_km"),
        F.expr(_GAP_SECONDS),
    )
    threshold_km = F.greatest(
        F.lit(min_km), F.col("gap_seconds") * max_km_per_hour / 3600
    )
    return with_distance.filter(F.col("distance_km") > threshold_km)


def detect_duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find charges repeated within `max_gap` under a different transaction number.

    Each charge is compared with the previous one for the same card, merchant and amount.
    """
    charges = transactions.dropna(subset=["merchant", "trans_num"]).filter("amt > 0")
    events = _select_card_events(charges, "merchant", "amt", "trans_num")
    return (
        with_previous_row(
            events, ["cc_num", "merchant", "amt"], _EVENT_ORDER, ["trans_num"]
        )
        .filter("trans_num <> previous.trans_num")
        .filter(f"instant - previous.instant <= {to_micros(max_gap)}")
        .selectExpr("id", "previous.id AS previous_id", "cc_num", "amt", _GAP_SECONDS)
    )


def _filter_missing_card_or_time(transactions: DataFrame) -> DataFrame:
    return transactions.filter(f"NOT ({HAS_CARD_AND_TIME})")


def _select_card_events(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select rows with a card number and event time, adding `instant` in epoch microseconds."""
    return transactions.filter(HAS_CARD_AND_TIME).select(
        epoch_micros(EVENT_TIME).alias("instant"),
        *dict.fromkeys(["id", "cc_num", *columns]),
    )


def _running_spend_aggregates() -> dict[str, RunningAggregate]:
    """Return running aggregates for row count, non-null amount count and spend.

    Amounts are summed as integer cents, which is exact and much faster than wide decimals.
    """
    return {
        "rows": running_sum(F.lit(1)),
        "priced": running_sum(F.expr("int(amt IS NOT NULL)")),
        "cents": running_sum(F.expr("bigint(amt * 100)")),
    }
