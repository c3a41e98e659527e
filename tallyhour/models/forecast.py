"""Hourly event volume forecasts per origin."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhour.functions.times import format_hour
from tallyhour.operators.grid import build_hour_origin_grid, with_event_counts
from tallyhour.partitions import Hour, HourRange
from tallyhour.schemas import ORIGIN

_HOURS_PER_WEEK = 168


def forecast_volume(
    events: DataFrame,
    origins: DataFrame,
    start_hour: Hour,
    weeks: int = 4,
    horizon: int = 48,
) -> DataFrame:
    """Train on `weeks` full weeks from `start_hour` and return forecast and actual counts for the next `horizon` hours.

    Each origin gets a least-squares model with hour-of-day and day-of-week effects and a linear
    trend. Over full weeks, every hour and weekday combination occurs equally often, and removing
    both effects from the trend leaves the week index. The three terms are then orthogonal, so the
    exact solution needs only group means and a single slope.
    """
    if weeks < 2 or start_hour.number % 24:
        raise ValueError("the fit needs two or more weeks that start at midnight")
    training_hours = weeks * _HOURS_PER_WEEK
    hours = HourRange(start_hour, start_hour + (training_hours + horizon - 1))
    elapsed = F.col("hour") - start_hour.number
    centered_week = F.floor(elapsed / _HOURS_PER_WEEK) - (weeks - 1) / 2
    training_count = F.when(elapsed < training_hours, F.col("event_count"))

    def mean(value: Column, *partition_cols: Column) -> Column:
        return F.avg(value).over(Window.partitionBy(ORIGIN, *partition_cols))

    weekly_slope = mean(training_count * centered_week) / ((weeks**2 - 1) / 12)
    fitted = (
        mean(training_count, elapsed % 24)
        + mean(training_count, F.floor(elapsed / 24) % 7)
        - mean(training_count)
        + weekly_slope * centered_week
    )
    return (
        with_event_counts(build_hour_origin_grid(origins, hours), events, hours)
        .repartition(ORIGIN)
        .withColumn("forecast", F.greatest(fitted, F.lit(0.0)))
        .filter(elapsed >= training_hours)
        .select(format_hour(F.col("hour")).alias("target_hour"), "*")
        .select(
            ORIGIN,
            "target_hour",
            "forecast",
            F.col("event_count").alias("actual_count"),
        )
    )
