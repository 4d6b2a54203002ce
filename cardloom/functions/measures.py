"""Shared feature measures, defined over the output columns of `operators.totals.totals`.

A measure is null when its group has no non-null inputs. Rounding is half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(20,2)"


def total_transactions() -> Column:
    """Return the row count, including rows with a null amount or label."""
    return F.col("row_count").alias("total_transactions")


def total_amt() -> Column:
    return checked_cast(F.col("amt_sum"), MONEY_TOTAL_TYPE, "total_amt")


def avg_amt() -> Column:
    """Return the mean amount, rounded to 6 places (the scale of a decimal mean) and then to 4."""
    return F.round(rounded_ratio(F.col("amt_sum"), "amt_count", 6), 4).alias("avg_amt")


def fraud_count() -> Column:
    """Return the sum of the fraud labels, so a label of 2 counts twice."""
    return F.col("is_fraud_sum").alias("fraud_count")


def fraud_rate_labelled() -> Column:
    """Return the fraud rate over labelled rows, rounded to 4 decimal places."""
    return rounded_ratio(F.col("is_fraud_sum"), "is_fraud_count", 4).alias("fraud_rate")


def fraud_rate_overall() -> Column:
    """Return the fraud rate over all rows, labelled or not, rounded to 6 decimal places."""
    return rounded_ratio(F.col("is_fraud_sum"), "row_count", 6).alias("fraud_rate")


def avg_city_pop() -> Column:
    """Return the transaction-weighted mean city population, rounded to 2 decimal places."""
    return rounded_ratio(F.col("city_pop_sum"), "city_pop_count", 2).alias(
        "avg_city_pop"
    )


def mean_of(column: str) -> Column:
    """Return the unrounded mean of a column from its aggregated sum and count."""
    return ratio(F.col(f"{column}_sum"), F.col(f"{column}_count"))


def rounded_ratio(numerator: Column, denominator: Column | str, scale: int) -> Column:
    """Divide and round using decimals, since floating-point error could round a tie down."""
    return F.round(F.try_divide(numerator.cast("decimal(22,2)"), denominator), scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    quotient = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.when(denominator > 0, quotient)


def checked_cast(value: Column, data_type: str, name: str) -> Column:
    """Cast to `data_type` and alias as `name`. Overflow fails the job regardless of ANSI mode."""
    error_message = F.concat(
        F.lit(f"{name} does not fit {data_type}: "), value.cast("string")
    )
    overflow_error = F.when(F.isnotnull(value), F.raise_error(error_message))
    return F.coalesce(value.try_cast(data_type), overflow_error).alias(name)
