"""Forecast hourly job submissions for capacity planning.

Each forecast is a weekly level multiplied by day-of-week and hour-of-day seasonal shares. The level extrapolates
the trend of all earlier weeks, with exponentially decaying weights so that incorrect creation years cannot distort it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from smeltery.functions.numbers import sum_or_zero
from smeltery.functions.times import (
    MICROS_PER_MINUTE,
    interval,
    micros_between,
    as_timestamp_ntz,
)
from smeltery.schemas import CREATED
from smeltery.session import materialize

HOURS_PER_WEEK = 168

# Half-life of the exponential decay applied to each week's weight.
HALF_LIFE_WEEKS = 4

# Below this total weight (roughly that of the last four weeks) the trend is mostly noise, so use the mean instead.
MIN_WEIGHT_FOR_TREND = 2.5


def forecast_hourly_volume(bronze: DataFrame, start: datetime) -> DataFrame:
    """Return forecast and actual hourly job counts for the week from ``start``, forecasting from earlier jobs only."""
    created = col(CREATED)
    job_count = col("jobs")
    week = col("week")
    hour = col("hour")
    offset_micros = micros_between(as_timestamp_ntz(start), created)
    micros_per_hour = lit(60 * MICROS_PER_MINUTE)
    hours = call_function(
        "div", offset_micros - pmod(offset_micros, micros_per_hour), micros_per_hour
    )
    counts = materialize(
        bronze.filter(created < as_timestamp_ntz(start + timedelta(weeks=1)))
        .groupBy(
            floor(hours / HOURS_PER_WEEK).alias("week"),
            pmod(hours, lit(HOURS_PER_WEEK)).alias("hour"),
        )
        .agg(count("*").alias("jobs")),
        "hourly",
    ).rows
    is_past = week < 0
    weekly_level = (
        counts.filter(is_past)
        .groupBy(week)
        .agg(F.sum(job_count).alias("jobs"))
        .agg(_estimate_level(week, job_count))
        .scalar()
    )

    past_total = F.sum("past_jobs")

    def seasonal_share(period: Column) -> Column:
        return try_divide(
            past_total.over(Window.partitionBy(period)),
            past_total.over(Window.partitionBy()),
        )

    hour_spine = bronze.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF("hour")
    return (
        counts.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(hour)
        .agg(
            F.sum(when(is_past, job_count)).alias("past_jobs"),
            sum_or_zero(when(~is_past, job_count)).alias("actual_jobs"),
        )
        .select(
            (as_timestamp_ntz(start) + interval("1 hour") * hour).alias("hour_start"),
            "actual_jobs",
            zeroifnull(
                weekly_level
                * seasonal_share(floor(hour / 24))
                * seasonal_share(hour % 24)
            ).alias("forecast_jobs"),
        )
    )


def _estimate_level(week: Column, jobs: Column) -> Column:
    """Estimate the job count for week 0 by weighted least squares over earlier weeks."""
    weight = F.pow(2, week / HALF_LIFE_WEEKS)

    def ewma(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    slope = try_divide(
        ewma(week * jobs) - ewma(week) * ewma(jobs),
        ewma(week * week) - ewma(week) * ewma(week),
    )
    trend_level = greatest(ewma(jobs) - slope * ewma(week), lit(0.0))
    return when(F.sum(weight) >= MIN_WEIGHT_FOR_TREND, trend_level).otherwise(
        ewma(jobs)
    )
