"""Data quality and timeliness reports for events in the lake."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.functions.text import to_comparison_key
from tallyhour.functions.times import (
    format_date,
    day_number,
    micros_after_hour_end,
    hour_to_timestamp,
)
from tallyhour.partitions import FIRST_HOUR, RUN_DELAY_MINUTES
from tallyhour.schemas import IDENTIFIER, ORIGIN, RECEIVED_EVENT_SCHEMA

WAIT_MINUTES = (0, 15, 60, 360, 1440, 4320)

_MICROS_PER_MINUTE = 60_000_000

# A percentile's rank error is at most the event count divided by this value.
_PERCENTILE_ACCURACY = 2000


def _received_day() -> Column:
    return day_number("received_at").alias("day")


def _received_date() -> Column:
    return format_date(F.col("day")).alias("received_date")


def profile_quality(events: DataFrame) -> DataFrame:
    """Count events that the rollup drops, groups under null keys or double-counts, per arrival day and origin."""
    occurred_at = F.col("occurred_at")
    row_count = F.col("count")
    issue_conditions = {
        "null_time": occurred_at.isNull(),
        "null_identifier": F.col(IDENTIFIER).isNull(),
        "null_another_id": F.col("another_id").isNull(),
        "null_type": F.col("event_type").isNull(),
        "before_grid": occurred_at < hour_to_timestamp(FIRST_HOUR),
        "from_future": occurred_at > F.col("received_at"),
    }
    dedup_keys = [
        to_comparison_key(F.col(name)) if name == "raw" else name
        for name in RECEIVED_EVENT_SCHEMA.names
    ]
    return (
        events.groupBy(*dedup_keys)
        .count()
        .groupBy(_received_day(), ORIGIN)
        .agg(
            F.sum(row_count).alias("row_count"),
            *[
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in issue_conditions.items()
            ],
            F.sum(row_count - 1).alias("repeated_rows"),
        )
        .select(
            _received_date(), ORIGIN, "row_count", *issue_conditions, "repeated_rows"
        )
    )


def compute_completeness(
    events: DataFrame, wait_minutes: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """Compute the share of each origin's events received by each `wait_minutes` threshold after their hour ends."""
    arrival_counts = [
        F.struct(
            F.lit(minutes).alias("wait_minutes"),
            F.count_if(F.col("lateness") <= minutes * _MICROS_PER_MINUTE).alias(
                "arrived_events"
            ),
        )
        for minutes in wait_minutes
    ]
    return (
        events.filter(F.col("occurred_at").isNotNull())
        .withColumn("lateness", micros_after_hour_end())
        .groupBy(ORIGIN)
        .agg(
            F.array(*arrival_counts).alias("waits"), F.count("*").alias("total_events")
        )
        .select(ORIGIN, F.inline("waits"), "total_events")
        .withColumn("complete_share", F.col("arrived_events") / F.col("total_events"))
    )


def compute_delay_percentiles(events: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 delivery delay in whole seconds, per arrival day and origin."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("occurred_at")
    floored_delay_seconds = F.unix_seconds(F.timestamp_micros(delay_micros))
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    percentiles = F.percentile_approx(
        floored_delay_seconds, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        events.filter(F.col("occurred_at").isNotNull())
        .groupBy(_received_day(), ORIGIN)
        .agg(F.count("*").alias("event_count"), percentiles.alias("at"))
        .select(
            _received_date(),
            ORIGIN,
            "event_count",
            *[F.col("at")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def compute_origin_freshness(events: DataFrame) -> DataFrame:
    """Return the latest arrival time, latest non-future event time and late event count per origin and source.

    Late events are those that missed their scheduled run. `events` may be a streaming DataFrame.
    """
    valid_event_time = F.when(
        F.col("occurred_at") <= F.col("received_at"), F.col("occurred_at")
    )
    return events.groupBy(ORIGIN, "source").agg(
        F.count("*").alias("event_count"),
        F.max("received_at").alias("last_received_at"),
        F.max(valid_event_time).alias("newest_event_at"),
        F.count_if(
            micros_after_hour_end() > RUN_DELAY_MINUTES * _MICROS_PER_MINUTE
        ).alias("late_events"),
    )
