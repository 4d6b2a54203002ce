"""Partitioning, data quality and completeness queries for the transaction store."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.analytics import losses, quality
from cardloom.operators import arrivals
from cardloom.plans import maintenance
from cardloom.plans.ingest import import_transactions
from cardloom.runtime.scratch import scratch_path
from cardloom.sources.dataset import read_table
from cardloom.sources.tables import transaction_table


def quarter_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store partitioned by event quarter and summarize each partition."""
    table = transaction_table(spark, scratch_path(spark, "by-quarter"))
    import_transactions(read_table(spark, data_dir, "raw_transactions"), table)
    return maintenance.summarize_quarters(table)


def keyless_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the store with null-key rows deduplicated and return the removed duplicates."""
    target_table = transaction_table(spark, scratch_path(spark, "cleaned"))
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return maintenance.remove_keyless_duplicates(raw_df, target_table)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction numbers by their presence in the files, the topic and the store."""
    return quality.reconcile_sources(
        read_table(spark, data_dir, "csv_records"),
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "raw_transactions"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null, empty-string and distinct counts and top value frequency."""
    return quality.profile_columns(read_table(spark, data_dir, "raw_transactions"))


def raw_quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that conform to the schema but would distort the features."""
    return quality.find_rule_violations(read_table(spark, data_dir, "raw_transactions"))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag by event month, to help decide when a period can be closed."""
    return quality.compute_ingest_lag(read_table(spark, data_dir, "raw_transactions"))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected records and messages by invalid field, per file and topic partition."""
    return losses.summarise_rejections(
        _read_all_arrivals(spark, data_dir).filter("NOT valid")
    )


def lost_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction numbers that were rejected on every delivery and are not in the store."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return losses.find_lost_transactions(_read_all_arrivals(spark, data_dir), raw_df)


def shortened_card_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a cardholder's rows to recover numbers rounded to six digits by scientific notation."""
    return losses.recover_truncated_card_numbers(
        read_table(spark, data_dir, "raw_transactions")
    )


def _read_all_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = arrivals.from_records(read_table(spark, data_dir, "csv_records"))
    messages_df = arrivals.from_messages(read_table(spark, data_dir, "topic_messages"))
    return records_df.drop("arrival").unionByName(messages_df.drop("arrival"))
