"""Forecast daily transaction counts per category with a multiplicative seasonal model.

    forecast = category level x month x weekday x yearly growth

The three factors are shared by all categories and shrunk toward 1 where data is sparse. All years
are used, with weights that by default halve for each year back. Near-empty months followed by
normal ones indicate outlier dates or an outage, and are excluded when estimating the factors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.times import Quarter, timestamp_literal
from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import join_null_safe
from cardloom.schemas import EVENT_TIME

# Pseudocount added to the observed and expected counts to shrink each factor toward 1.
PRIOR_ROWS = 60
# A month is active if it reaches this fraction of the row-weighted median monthly volume.
MIN_ACTIVE_VOLUME_RATIO = 0.1
# The growth trend extends back this many years and is held flat before that.
TREND_YEARS = 10


def forecast_volume(
    transactions: DataFrame, quarter: Quarter, yearly_decay: float = 0.5
) -> DataFrame:
    """Return daily forecast and actual counts per category for `quarter`, fitted on prior data."""
    first_day = F.lit(quarter.start.date())
    last_day = F.lit(quarter.end.date())
    counts = materialize(
        transactions.filter(
            F.col(EVENT_TIME) < timestamp_literal(quarter.following.start)
        )
        .groupBy("category", F.col(EVENT_TIME).cast("date").alias("day"))
        .count()
    )
    training_counts = counts.filter(F.col("day") < first_day)
    years_ago = F.ceil(F.months_between(first_day, F.trunc("day", "month")) / 12)
    weight = F.when(F.col("day") < first_day, F.pow(F.lit(yearly_decay), years_ago - 1))

    daily_totals = training_counts.groupBy("day").agg(F.sum("count").alias("rows"))
    active_months = materialize(_get_active_months(daily_totals))
    calendar = (
        _build_calendar(active_months, last_day)
        .join(daily_totals, "day", "left")
        .fillna({"rows": 0})
    )
    trend = F.pow(
        _yearly_growth(active_months), -F.least(years_ago, F.lit(TREND_YEARS))
    )
    factors = _apply_seasonality(
        calendar.withColumns({"weight": weight, "factor": trend})
    )

    exposure = factors.agg(F.sum(F.col("weight") * F.col("factor"))).scalar()
    category_volumes = training_counts.groupBy("category").agg(
        F.sum(weight * F.col("count")).alias("volume")
    )
    forecast_days = category_volumes.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    with_actuals = join_null_safe(
        forecast_days.join(factors, "day"), counts, ["category", "day"], "left"
    )
    forecast = F.zeroifnull(F.try_divide("volume", exposure)) * F.col("factor")
    return with_actuals.select(
        "category",
        F.col("day").alias("forecast_date"),
        F.zeroifnull("count").alias("actual_count"),
        F.round(forecast, 6).alias("forecast_count"),
    )


def _get_active_months(daily_totals: DataFrame) -> DataFrame:
    monthly_totals = daily_totals.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("rows").alias("rows"), F.min("day").alias("first_day")
    )
    weighted_median = monthly_totals.agg(
        F.percentile("rows", 0.5, F.col("rows"))
    ).scalar()
    return monthly_totals.filter(
        F.col("rows") >= MIN_ACTIVE_VOLUME_RATIO * weighted_median
    )


def _build_calendar(active_months: DataFrame, last_day: Column) -> DataFrame:
    """List the days of the active months from their earliest event, extended through `last_day`."""
    first_day, latest_month = (
        active_months.agg(bound).scalar()
        for bound in (F.min("first_day"), F.max("month"))
    )
    end = F.when(F.col("month") == latest_month, last_day).otherwise(
        F.last_day("month")
    )
    date_ranges = active_months.select(
        F.greatest("month", first_day).alias("start"), end.alias("end")
    )
    return date_ranges.select(F.explode(F.sequence("start", "end")).alias("day"))


def _yearly_growth(active_months: DataFrame) -> Column:
    """Return the median year-over-year volume ratio across active months."""
    prior_year = active_months.selectExpr(
        "add_months(month, 12) AS month", "rows AS was"
    )
    ratio = F.median(_smoothed_ratio(F.col("rows"), F.col("was")))
    return F.coalesce(
        active_months.join(prior_year, "month").agg(ratio).scalar(), F.lit(1.0)
    )


def _apply_seasonality(days: DataFrame) -> DataFrame:
    """Multiply each day's `factor` by its weekday and month seasonal factors."""
    observed, exposure = (
        F.sum(F.col("weight") * F.col(name)) for name in ("rows", "factor")
    )
    days = materialize(days)
    days = days.withColumn("level", days.agg(F.try_divide(observed, exposure)).scalar())
    for season in (F.weekday("day"), F.month("day")):
        season_window = Window.partitionBy(season)
        effect = _smoothed_ratio(
            observed.over(season_window), F.col("level") * exposure.over(season_window)
        )
        days = days.withColumn("factor", F.col("factor") * effect)
    return materialize(days.select("day", "weight", "factor"))


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (F.zeroifnull(observed) + PRIOR_ROWS) / (F.zeroifnull(expected) + PRIOR_ROWS)
