"""Approximate aggregations that use mergeable, bounded-size sketches to avoid large shuffles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.times import quarter_label
from cardloom.schemas import EVENT_TIME, GROUP, HAS_CARD_AND_TIME
from cardloom.sources.tables import FolderTable

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
CARD_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 5_000
# A frequent-items sketch of this size has a count error below 0.1 percent of the total rows.
MAX_TRACKED_ITEMS = 4_096

_MERGE_GROUPS = 256


def estimate_group_velocity(transactions: DataFrame) -> DataFrame:
    """Estimate distinct cards and transactions per card in each group. Null counts as one card."""
    card_count = F.hll_sketch_estimate(_card_sketch()) + F.max(F.isnull("cc_num")).cast(
        "bigint"
    )
    group_counts = transactions.groupBy(*GROUP).agg(
        F.count("*").alias("total_transactions"), card_count.alias("approx_cards")
    )
    return group_counts.withColumn(
        "approx_velocity", F.expr("total_transactions / approx_cards")
    )


def card_summary_table(spark: SparkSession, path: str) -> FolderTable:
    schema = {
        "category": "string",
        "event_quarter": "string",
        "rows": "bigint",
        "cards": "binary",
    }
    return FolderTable(spark, path, schema).create()


def summarise_cards(transactions: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of card numbers per category and quarter."""
    return (
        transactions.filter(HAS_CARD_AND_TIME)
        .groupBy("category", quarter_label(EVENT_TIME).alias("event_quarter"))
        .agg(F.count("*").alias("rows"), _card_sketch().alias("cards"))
    )


def cumulative_cards(summaries: DataFrame) -> DataFrame:
    """Estimate quarterly and cumulative distinct card counts using only the summaries.

    Multiple summaries for the same category and quarter are merged.
    """
    quarters = summaries.groupBy("category", "event_quarter").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("cards").alias("cards")
    )
    cumulative_window = Window.partitionBy("category").orderBy("event_quarter")
    return quarters.select(
        "category",
        "event_quarter",
        F.sum("rows").over(cumulative_window).alias("cumulative_transactions"),
        F.hll_sketch_estimate("cards").alias("quarter_cards"),
        F.hll_sketch_estimate(F.hll_union_agg("cards").over(cumulative_window)).alias(
            "cumulative_cards"
        ),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per category and fraud label."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("amt", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        transactions.filter("amt IS NOT NULL")
        .groupBy("category", "is_fraud")
        .agg(
            F.count("*").alias("row_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.009) -> DataFrame:
    """Find cards and merchants whose estimated share of non-null values is at least `min_share`.

    Each task builds sketches for its own partition. These are merged in two stages so that no
    single task has to merge every sketch in the cluster.
    """
    items = (
        transactions.selectExpr("string(cc_num) AS card", "merchant")
        .unpivot([], ["card", "merchant"], "kind", "name")
        .filter("name IS NOT NULL")
    )
    partial_sketches = items.groupBy(
        "kind", (F.spark_partition_id() % _MERGE_GROUPS).alias("part")
    ).agg(
        F.expr(f"approx_top_k_accumulate(name, {MAX_TRACKED_ITEMS}) AS sketch"),
        F.count("*").alias("rows"),
    )
    merged_sketches = partial_sketches.groupBy("kind").agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
        F.sum("rows").alias("counted_rows"),
    )
    top_k = min(MAX_TRACKED_ITEMS, int(2 / min_share))
    top_items = merged_sketches.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    heavy_hitters = top_items.filter(
        F.col("count") >= F.col("counted_rows") * min_share
    )
    return heavy_hitters.selectExpr(
        "kind", "item AS name", "`count` AS approx_count", "counted_rows"
    )


def _card_sketch() -> Column:
    return F.hll_sketch_agg("cc_num", CARD_SKETCH_BITS)
