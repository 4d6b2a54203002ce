"""Data quality reports on the completeness, validity and timeliness of stored transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.geo import is_valid_coordinate
from cardloom.functions.times import epoch_seconds, month_label
from cardloom.operators.messages import decode_messages
from cardloom.operators.projection import union_all
from cardloom.operators.records import parse_records
from cardloom.scaling.quantiles import exact_percentiles
from cardloom.schemas import EVENT_TIME, FIELDS, TRANSACTION_KEY

CLOCK_TOLERANCE_SECONDS = 60


def profile_columns(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Profile each column's null count, exact distinct count, mode frequency and string lengths.

    All columns share one scan and one shuffle of (column, value) counts.
    """
    values = F.array(*[F.expr(f"CAST(`{name}` AS string)") for name in columns])
    unpivoted = df.select(F.posexplode(values).alias("place", "value"))
    value_counts = unpivoted.groupBy("place", "value").count()
    profiles = value_counts.groupBy("place").agg(
        F.expr("sum(`count`) AS row_count"),
        F.expr("sum(if(value IS NULL, `count`, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(if(value IS NULL, 0, `count`)) AS top_count"),
        F.expr("sum(if(value = '', `count`, 0)) AS empty_count"),
        F.expr("max(length(value)) AS max_length"),
    )
    metric_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    column_lookup = df.sparkSession.tvf.posexplode(F.lit(list(columns))).toDF(
        "place", "column_name"
    )
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        column_lookup.join(profiles, "place", "left")
        .fillna(0, [*metric_columns, "empty_count"])
        .select(
            "column_name",
            *metric_columns,
            *[
                F.when(is_string, F.col(name)).alias(name)
                for name in ("empty_count", "max_length")
            ],
        )
    )


def find_rule_violations(transactions: DataFrame) -> DataFrame:
    """Return one (`id`, `rule_name`) row for each data quality rule a transaction violates."""
    failed_rules = F.array(
        *[F.when(is_violated, name) for name, is_violated in _rules().items()]
    )
    violations = transactions.select("id", F.explode(failed_rules).alias("rule_name"))
    return violations.filter("rule_name IS NOT NULL")


def _rules() -> dict[str, Column]:
    event_seconds = epoch_seconds(EVENT_TIME)
    tolerance = CLOCK_TOLERANCE_SECONDS - 1
    return {
        "missing_key": F.expr(f"coalesce({TRANSACTION_KEY}, '') = ''"),
        "missing_time": F.isnull(EVENT_TIME),
        "label_range": F.expr("is_fraud NOT IN (0, 1)"),
        "state_form": ~F.col("state").rlike(r"^[A-Z][A-Z]\z"),
        "population": F.expr("city_pop <= 0"),
        "coordinates": ~(
            is_valid_coordinate("lat", "long")
            & is_valid_coordinate("merch_lat", "merch_long")
        ),
        "clock_mismatch": ~F.col("unix_time").between(
            event_seconds - tolerance, event_seconds + tolerance
        ),
    }


def compute_ingest_lag(transactions: DataFrame) -> DataFrame:
    """Summarise the lag from event time to ingestion, in seconds, for each event month."""
    lags = transactions.filter(
        f"{EVENT_TIME} IS NOT NULL AND ingested_at IS NOT NULL"
    ).select(
        month_label(EVENT_TIME).alias("event_month"),
        month_label("ingested_at").alias("ingest_month"),
        (epoch_seconds("ingested_at") - epoch_seconds(EVENT_TIME)).alias("lag"),
    )
    monthly_stats = lags.groupBy("event_month").agg(
        F.expr("count(1) AS row_count"),
        F.expr("count_if(`lag` < 0) AS early_rows"),
        F.expr("count_if(ingest_month > event_month) AS after_month_rows"),
        F.expr("max(`lag`) AS max_lag"),
    )
    percentile_levels = {"median_lag": 50, "p99_lag": 99}
    percentiles = exact_percentiles(lags, ["event_month"], "lag", percentile_levels)
    return monthly_stats.join(percentiles, "event_month").select(
        "event_month",
        "row_count",
        "early_rows",
        "after_month_rows",
        *percentile_levels,
        "max_lag",
    )


def reconcile_sources(
    records: DataFrame, messages: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count transaction keys by their presence in the source files, the topic and the store."""
    sources = {
        "file_records": parse_records(records, [TRANSACTION_KEY]),
        "messages": decode_messages(messages, [TRANSACTION_KEY]),
        "stored_rows": stored,
    }
    occurrences = union_all(
        df.select(TRANSACTION_KEY, F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    key_counts = (
        occurrences.filter(F.isnotnull(TRANSACTION_KEY))
        .groupBy(TRANSACTION_KEY)
        .agg(*[F.expr(f"count_if(source = '{name}') AS {name}") for name in sources])
    )
    return key_counts.groupBy(
        F.expr("file_records > 0 AS in_files"),
        F.expr("messages > 0 AS in_topic"),
        F.expr("stored_rows > 0 AS in_store"),
    ).agg(
        F.count("*").alias("key_count"),
        *[F.sum(name).alias(name) for name in sources],
        F.min(TRANSACTION_KEY).alias("first_key"),
    )
