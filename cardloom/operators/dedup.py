"""Insert-if-absent deduplication by transaction key, with diagnostic reports.

Keys are compared exactly and '' is a valid key. Rows with a null key never conflict. Invalid
arrivals are excluded from deduplication, so a later valid row with the same key is still inserted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.totals import select_row_per_key
from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import join_skewed, prefilter_by_keys
from cardloom.schemas import FIELDS
from cardloom.schemas import TRANSACTION_KEY as KEY


def deduplicate_transactions(valid_df: DataFrame) -> DataFrame:
    """Keep the first arrival for each transaction key, and all arrivals with a null key."""
    return _deduplicate_keyed(valid_df).unionByName(_filter_keyless(valid_df))


def filter_new_transactions(
    valid_df: DataFrame, stored_df: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Deduplicate as in `deduplicate_transactions`, and drop keys that are already stored.

    Only the key column of `stored_df` is read, and it is not shuffled for typical batch sizes.
    Pass the batch's `row_count` to avoid an extra count.
    """
    return anti_join_stored_transactions(
        valid_df,
        prefilter_by_keys(
            _filter_keyed(stored_df).select(KEY), valid_df, [KEY], row_count
        ),
    )


def anti_join_stored_transactions(
    valid_df: DataFrame,
    stored_df: DataFrame,
    align_partitions: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Return the same rows as `filter_new_transactions`, using a single join.

    Use `align_partitions` to co-partition the batch with `stored_df`.
    """
    stored_keys = stored_df.select(KEY).toDF("_known")
    # Use a left join and a null filter, since Spark would push an anti join below the repartition.
    joined_df = align_partitions(_deduplicate_keyed(valid_df)).join(
        stored_keys, F.col(KEY) == F.col("_known"), "left"
    )
    return (
        joined_df.filter("_known IS NULL")
        .drop("_known")
        .unionByName(_filter_keyless(valid_df))
    )


def outcomes(arrivals: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Dry-run a load and return the outcome for each arrival.

    `outcome` is 'rejected', 'keyless', 'stored', 'duplicate' or 'new', whichever applies first.
    For a duplicate, `first_arrival` is the first valid arrival with the same key.
    """
    batch_df = materialize(arrivals.select("arrival", KEY, "valid", "reasons"))
    valid_keyed_df = _filter_keyed(batch_df.filter("valid"))
    stored_keys = prefilter_by_keys(
        _filter_keyed(stored_df), valid_keyed_df, [KEY]
    ).select(KEY, F.lit(True).alias("is_stored"))
    key_summary = (
        valid_keyed_df.unionByName(stored_keys, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            F.min("arrival").alias("first_arrival"),
            F.max("is_stored").alias("is_stored"),
        )
    )
    outcome = F.expr(f"""
        CASE WHEN NOT valid THEN 'rejected'
             WHEN {KEY} IS NULL THEN 'keyless'
             WHEN is_stored THEN 'stored'
             WHEN first_arrival < arrival THEN 'duplicate'
             ELSE 'new' END""")
    return (
        join_skewed(batch_df, key_summary, [KEY], "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "first_arrival", F.expr("if(outcome = 'duplicate', first_arrival, NULL)")
        )
        .select("arrival", KEY, "outcome", "reasons", "first_arrival")
    )


def find_conflicting_duplicates(arrivals: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find valid arrivals that would be dropped as duplicates but differ from the retained row.

    The retained row is the stored one (`kept_in` 'store'), or else the first arrival ('topic').
    `sent` and `kept` hold the two rows, and `changed_fields` lists the fields that differ.
    """
    incoming_df = materialize(
        _filter_keyed(arrivals.filter("valid")).select("arrival", *FIELDS)
    )
    existing_df = prefilter_by_keys(
        _filter_keyed(stored_df), incoming_df, [KEY]
    ).select("id", *FIELDS)
    candidates = existing_df.unionByName(incoming_df, allowMissingColumns=True).select(
        KEY,
        F.expr("if(id IS NULL, 'topic', 'store') AS kept_in"),
        F.struct(F.isnull("id"), "id", "arrival").alias("precedence"),
        F.struct(*FIELDS).alias("kept"),
    )
    can_conflict = F.expr("count(1) > 1 AND bool_or(kept_in = 'topic')")
    retained_df = select_row_per_key(
        candidates, [KEY], ["precedence"], F.min_by, can_conflict
    ).drop("precedence")
    changed_fields = [
        F.expr(f"if(sent.`{name}` <=> kept.`{name}`, NULL, '{name}')")
        for name in sorted(FIELDS)
    ]
    return (
        join_skewed(
            incoming_df.select("arrival", KEY, F.struct(*FIELDS).alias("sent")),
            retained_df,
            [KEY],
        )
        .withColumn("changed_fields", F.concat_ws(",", *changed_fields))
        .filter("changed_fields <> ''")
    )


def find_keyless_duplicates(stored_df: DataFrame) -> DataFrame:
    """Find stored rows with a null key that match a row with a lower id on all 22 fields.

    Returns their `id`, the original row's `kept_id`, and the total number of `copies`.
    """
    keyless_df = materialize(
        _filter_keyless(stored_df).select("id", F.struct(*FIELDS).alias("fields"))
    )
    duplicate_groups = (
        keyless_df.groupBy("fields")
        .agg(F.min("id").alias("kept_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = join_skewed(
        keyless_df, duplicate_groups, ["fields"], where=F.expr("id <> kept_id")
    )
    return duplicates.select("id", "kept_id", "copies")


def _filter_keyed(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull(KEY))


def _filter_keyless(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull(KEY))


def _deduplicate_keyed(valid_df: DataFrame) -> DataFrame:
    return select_row_per_key(_filter_keyed(valid_df), [KEY], ["arrival"], F.min_by)
