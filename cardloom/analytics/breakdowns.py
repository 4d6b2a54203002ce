"""Fraud metrics broken down by dimensions beyond those used in the snapshots."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions import measures, times
from cardloom.operators.totals import merge_totals, sum_aggregates, totals
from cardloom.schemas import EVENT_TIME

ROLLUP_DIMENSIONS = {"q": "event_quarter", "c": "category", "s": "state"}
# Each edge is the inclusive lower bound of the next bin.
AMOUNT_BIN_EDGES = (10, 25, 50, 100, 250, 1000)


def build_feature_rollup(transactions: DataFrame) -> DataFrame:
    """Compute metrics and exact card counts for every subset of quarter, category and state.

    The `grain` column identifies the grouping set. A cube with a distinct count would shuffle each
    row eight times. Instead, the totals are repartitioned by card once, and each card's eight
    grains are then aggregated without another shuffle.
    """
    dimensions = list(ROLLUP_DIMENSIONS.values())
    grains = [
        "".join(codes)
        for size in range(len(dimensions) + 1)
        for codes in combinations(ROLLUP_DIMENSIONS, size)
    ]
    df = transactions.withColumn("event_quarter", times.quarter_label(EVENT_TIME))
    card_totals = totals(df, [*dimensions, "cc_num"]).repartition("cc_num")
    expanded = card_totals.withColumn("grain", F.explode(F.lit(grains))).withColumns(
        {
            name: F.expr(f"if(contains(grain, '{code}'), {name}, NULL)")
            for code, name in ROLLUP_DIMENSIONS.items()
        }
    )
    rollup = (
        merge_totals(expanded, ["grain", *dimensions, "cc_num"])
        .groupBy("grain", *dimensions)
        .agg(*sum_aggregates(), F.count("*").alias("card_count"))
    )
    return rollup.select(
        F.expr("if(grain = '', 'all', grain) AS grain"),
        *dimensions,
        measures.total_transactions(),
        "card_count",
        measures.mean_of("amt").alias("avg_amt"),
        measures.fraud_count(),
        measures.mean_of("is_fraud").alias("fraud_rate_labelled"),
        F.expr("is_fraud_sum / row_count AS fraud_rate_overall"),
    )


def compute_segment_fraud_rates(transactions: DataFrame) -> DataFrame:
    """Compute fraud metrics by hour of day, gender, job, 10-year age bucket and city size.

    City size is the number of digits in the city's population.
    """
    event_date = F.col(EVENT_TIME).cast("date")
    segments = {
        "hour": F.hour(EVENT_TIME),
        "gender": F.col("gender"),
        "job": F.col("job"),
        "age": F.when(
            F.col("dob") <= event_date,
            F.floor(_age_in_years(F.col("dob"), event_date) / 10) * 10,
        ),
        "city_size": F.expr("if(city_pop >= 1, length(string(city_pop)), NULL)"),
    }
    segmented = transactions.select(
        "amt",
        "is_fraud",
        *[expr.cast("string").alias(name) for name, expr in segments.items()],
    )
    unpivoted = segmented.unpivot(
        ["amt", "is_fraud"], list(segments), "dimension", "segment"
    )
    return totals(unpivoted, ["dimension", "segment"]).select(
        "dimension",
        "segment",
        measures.total_transactions(),
        measures.mean_of("amt").alias("avg_amt"),
        measures.fraud_count(),
        measures.mean_of("is_fraud").alias("fraud_rate"),
    )


def compute_amount_drift(transactions: DataFrame) -> DataFrame:
    """Compute the quarter-over-quarter population stability index (PSI) of amounts per category."""
    bins = range(len(AMOUNT_BIN_EDGES) + 1)
    binned = transactions.filter(
        f"amt IS NOT NULL AND {EVENT_TIME} IS NOT NULL"
    ).select(
        "category",
        times.quarter_index(EVENT_TIME).alias("quarter"),
        F.expr(" + ".join(f"int(amt >= {edge})" for edge in AMOUNT_BIN_EDGES)).alias(
            "band"
        ),
    )
    # Additive smoothing: add 0.5 to each bin count to keep the logarithm finite for empty bins.
    smoothed_total = F.count("*") + len(bins) / 2
    shares = [
        (F.count_if(F.col("band") == bin_index) + 0.5) / smoothed_total
        for bin_index in bins
    ]
    quarters = binned.groupBy("category", "quarter").agg(
        F.count("*").alias("row_count"), F.array(*shares).alias("shares")
    )
    previous = F.lag(F.struct("quarter", "row_count", "shares"))
    psi_terms = F.zip_with(
        "shares", "was.shares", lambda curr, prev: (curr - prev) * F.log(curr / prev)
    )
    return (
        quarters.withColumn(
            "was", previous.over(Window.partitionBy("category").orderBy("quarter"))
        )
        .filter("was.quarter = quarter - 1")
        .select(
            "category",
            times.quarter_label(times.quarter_start(F.col("quarter"))).alias(
                "event_quarter"
            ),
            "row_count",
            F.col("was.row_count").alias("previous_row_count"),
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x).alias(
                "stability_index"
            ),
        )
    )


def _age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years. A 29 February birthday falls on 1 March in non-leap years."""

    def month_day(date: Column) -> Column:
        return F.month(date) * 100 + F.day(date)

    return (
        F.year(as_of)
        - F.year(birth_date)
        - (month_day(as_of) < month_day(birth_date)).cast("int")
    )
