"""Reports on data lost during ingestion, and recovery of truncated card numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.projection import union_all
from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import join_skewed, prefilter_by_keys
from cardloom.schemas import TRANSACTION_KEY as KEY

# A spreadsheet that exports a card number as 7.12345E+15 keeps six of its 13 or more digits.
CARD_PREFIX_DIGITS = 6
MIN_CARD_NUMBER = 10**12

_CARDHOLDER_COLUMNS = ("first", "last", "dob")


def summarise_rejections(rejects: DataFrame) -> DataFrame:
    """Count validation failures in quarantined records by source and field.

    `sole_fault_rows` counts the rows that would be accepted if the sender fixed only that field.
    """
    failures = rejects.withColumn("reason", F.explode(F.split("reasons", ",")))
    return failures.groupBy("source", "reason").agg(
        F.count("*").alias("rejected_rows"),
        F.count_if(F.expr("reason = reasons")).alias("sole_fault_rows"),
        F.min("position").alias("first_position"),
    )


def find_lost_transactions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Find transactions that need resending because they never passed validation and aren't stored.

    `source`, `position` and `reasons` describe the first rejected attempt, ordered by those columns.
    """
    keyed = incoming.filter(F.isnotnull(KEY))
    received = materialize(keyed.select(KEY, "valid", "source", "position", "reasons"))
    rejects = received.filter("NOT valid")
    attempts = rejects.groupBy(KEY).agg(
        F.count("*").alias("attempts"),
        F.min(F.struct("source", "position", "reasons")).alias("example"),
    )
    valid_keys = union_all(df.select(KEY) for df in (received.filter("valid"), stored))
    missing = attempts.join(
        prefilter_by_keys(valid_keys, rejects, [KEY]).distinct(), KEY, "left_anti"
    )
    return missing.select(KEY, "attempts", "example.*")


def recover_truncated_card_numbers(transactions: DataFrame) -> DataFrame:
    """Find card numbers with only zeros after the first six digits and try to recover them.

    Truncated numbers collide across cardholders, which distorts every per-card metric.
    `candidates` counts the same cardholder's full numbers that round to the truncated value. If
    there is exactly one, it is returned as `recovered_cc_num`.
    """
    unit = f"bigint(power(10, length(string(cc_num)) - {CARD_PREFIX_DIGITS}))"
    rounded_prefix = F.expr(
        f"(CAST(cc_num AS decimal(20,0)) + {unit} div 2) div {unit}"
    )
    cards = transactions.filter(F.col("cc_num") >= MIN_CARD_NUMBER).select(
        "id",
        "cc_num",
        *_CARDHOLDER_COLUMNS,
        (rounded_prefix.cast("decimal(7,0)") * F.expr(unit)).alias("shortened"),
    )
    join_keys = [*_CARDHOLDER_COLUMNS, "shortened"]
    candidates = (
        cards.filter("cc_num <> shortened")
        .dropna(subset=list(_CARDHOLDER_COLUMNS))
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("cc_num").alias("candidates"),
            F.min("cc_num").alias("candidate"),
        )
    )
    return join_skewed(
        cards.filter("cc_num = shortened"), candidates, join_keys, "left"
    ).selectExpr(
        "id",
        "cc_num",
        "coalesce(candidates, 0) AS candidates",
        "if(candidates = 1, candidate, NULL) AS recovered_cc_num",
    )
