"""The hourly rollup: event counts by UTC hour, identifier, device, event type and origin."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.functions.text import to_comparison_key
from tallyhour.functions.times import to_hour_number, format_hour
from tallyhour.schemas import (
    DATE,
    HOUR,
    IDENTIFIER,
    ORIGIN,
    STAGED_ROLLUP_SCHEMA,
    RUN_TIMESTAMP,
    SURROGATE_KEY,
)

ROLLUP_COLUMNS = [name for name in STAGED_ROLLUP_SCHEMA.names if name != RUN_TIMESTAMP]

# The only event columns that the rollup reads.
ROLLUP_INPUT_COLUMNS = ("occurred_at", IDENTIFIER, "another_id", "event_type", ORIGIN)

_GROUP_KEYS = ("hour", IDENTIFIER, "another_id", "event_type", ORIGIN)


def surrogate_key() -> Column:
    """Concatenate origin, event type, date, hour and identifier with `|`, skipping nulls. The key is not unique."""
    return F.concat_ws("|", ORIGIN, "event_type", DATE, HOUR, IDENTIFIER)


def current_run_timestamp() -> str:
    """Return the current UTC time as a run timestamp string."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def with_run_timestamp(rollup: DataFrame) -> DataFrame:
    """Add the run timestamp as a literal, so retried tasks write the same value."""
    return rollup.withColumn(RUN_TIMESTAMP, F.lit(current_run_timestamp()))


def with_hour(events: DataFrame) -> DataFrame:
    """Add the UTC `hour` number, dropping events with a null `occurred_at`."""
    return events.filter(F.col("occurred_at").isNotNull()).withColumn(
        "hour", to_hour_number("occurred_at")
    )


def get_event_partitions(events: DataFrame) -> DataFrame:
    """Return the distinct (hour, origin) partitions covered by the rollup of `events`."""
    cells = with_hour(events).select("hour", ORIGIN).distinct()
    return cells.select(format_hour(F.col("hour")).alias(HOUR), ORIGIN)


def roll_up(events: DataFrame) -> DataFrame:
    """Count events at the rollup grain, including duplicates. Events with a null `occurred_at` are excluded.

    Requires one shuffle, of partial counts with numeric keys; the string columns are derived afterwards.
    """
    return _format_rollup(
        with_hour(events).groupBy(*_GROUP_KEYS).agg(F.count("*").alias("event_count"))
    )


def roll_up_distinct(events: DataFrame) -> DataFrame:
    """Count deduplicated events, along with a `delivery_count` that includes duplicates.

    Rows that differ only in `received_at` are duplicate deliveries of the same event.
    """
    deduplicated = (
        with_hour(events)
        .groupBy(*_GROUP_KEYS, "occurred_at", "source", to_comparison_key(F.col("raw")))
        .count()
    )
    counts = deduplicated.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("event_count"), F.sum("count").alias("delivery_count")
    )
    return _format_rollup(counts, "delivery_count")


def _format_rollup(counts: DataFrame, *extra_columns: str) -> DataFrame:
    string_ids = {
        name: F.col(name).cast("string") for name in (IDENTIFIER, "another_id")
    }
    return (
        counts.withColumns({HOUR: format_hour(F.col("hour")), **string_ids})
        .withColumn(DATE, F.substring_index(HOUR, " ", 1))
        .withColumn(SURROGATE_KEY, surrogate_key())
        .select(*ROLLUP_COLUMNS, *extra_columns)
    )
