"""Reports on cards, merchants, segments and the networks between them."""

from pyspark.sql import DataFrame, SparkSession

from cardloom.analytics import breakdowns, cards, merchants, networks, sketches
from cardloom.operators import features
from cardloom.runtime.scratch import scratch_path
from cardloom.sources.dataset import read_table


def card_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's transaction count and the mean count across all cards."""
    counts = features.card_transaction_counts(
        read_table(spark, data_dir, "raw_transactions")
    )
    return features.attach_velocity(counts, counts)


def card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's quarterly volume, spend, fraud count, activity and top category."""
    return cards.build_quarterly_profiles(
        read_table(spark, data_dir, "raw_transactions")
    )


def card_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card's rolling 1-hour, 24-hour and 7-day count and spend at each transaction."""
    return cards.compute_velocity_features(
        read_table(spark, data_dir, "raw_transactions")
    )


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction with its card's past amounts, last purchase and known merchants."""
    return cards.compute_history_features(
        read_table(spark, data_dir, "raw_transactions")
    )


def cardholder_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's address history with validity periods (SCD Type 2)."""
    return cards.build_address_history(read_table(spark, data_dir, "raw_transactions"))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive purchases on a card that imply an impossible travel speed."""
    return cards.detect_impossible_travel(
        read_table(spark, data_dir, "raw_transactions")
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made within five minutes under a different transaction number."""
    return cards.detect_duplicate_charges(
        read_table(spark, data_dir, "raw_transactions")
    )


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten merchants with the highest fraud rate in each category."""
    return merchants.rank_merchants_by_fraud_rate(
        read_table(spark, data_dir, "raw_transactions")
    )


def common_points_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where cards were used in the two weeks before their first fraud."""
    return merchants.find_points_of_compromise(
        read_table(spark, data_dir, "raw_transactions")
    )


def feature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by quarter, category and state, with all subtotals."""
    return breakdowns.build_feature_rollup(
        read_table(spark, data_dir, "raw_transactions")
    )


def segment_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud metrics by hour of day, gender, job, age and city size."""
    return breakdowns.compute_segment_fraud_rates(
        read_table(spark, data_dir, "raw_transactions")
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quarter-over-quarter drift in each category's amount distribution."""
    return breakdowns.compute_amount_drift(
        read_table(spark, data_dir, "raw_transactions")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into rings linked by fraudulent transactions at shared merchants."""
    return networks.find_fraud_rings(read_table(spark, data_dir, "raw_transactions"))


def linked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into households by shared cardholders and addresses."""
    return networks.find_households(read_table(spark, data_dir, "raw_transactions"))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card and merchant by its graph proximity to known fraud."""
    return networks.propagate_risk(read_table(spark, data_dir, "raw_transactions"))


def approx_group_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards and transactions per card for each category and state."""
    return sketches.estimate_group_velocity(
        read_table(spark, data_dir, "raw_transactions")
    )


def approx_cumulative_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a card sketch per category and quarter, then estimate cumulative distinct cards."""
    summaries = sketches.card_summary_table(
        spark, scratch_path(spark, "card-summaries")
    )
    transactions = read_table(spark, data_dir, "raw_transactions")
    summaries.append(sketches.summarise_cards(transactions), "all-quarters")
    return sketches.cumulative_cards(summaries.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per category and label."""
    return sketches.estimate_amount_quantiles(
        read_table(spark, data_dir, "raw_transactions")
    )


def heavy_cards_and_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cards and merchants with roughly 1% or more of all transactions."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "raw_transactions"))
