"""Exact reports on identifier activity.

Events can be heavily skewed toward one identifier, so each report pre-aggregates them by
identifier and period. Window functions never run over raw events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhour.functions.times import (
    format_date,
    day_number,
    monday_of,
    occurred_within,
    hour_to_timestamp,
)
from tallyhour.partitions import FIRST_HOUR, HourRange
from tallyhour.schemas import IDENTIFIER, ORIGIN


def filter_attributed_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null identifier and event time, and add the UTC day number as `day`."""
    is_attributed = F.col(IDENTIFIER).isNotNull() & F.col("occurred_at").isNotNull()
    return events.filter(is_attributed).withColumn("day", day_number("occurred_at"))


def _activity_date() -> Column:
    return format_date(F.col("day")).alias("activity_date")


def compute_subtotals(events: DataFrame) -> DataFrame:
    """Count events and distinct identifiers over a cube of day, origin and event type.

    `total_level` is a bitmask of the rolled-up dimensions (day 4, origin 2, type 1), which distinguishes
    a subtotal from a null event type. Counts are repartitioned by identifier before being exploded
    into the eight grouping levels, so the exploded rows are never shuffled.
    """
    dimension_bits = {"day": 4, ORIGIN: 2, "event_type": 1}
    dated_events = events.filter(F.col("occurred_at").isNotNull()).withColumn(
        "day", day_number("occurred_at")
    )
    masked_dimensions = {
        name: F.when(F.col("total_level").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        dated_events.groupBy(*dimension_bits, IDENTIFIER)
        .count()
        .repartition(IDENTIFIER)
        .withColumn("total_level", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .withColumns(masked_dimensions)
        .groupBy("total_level", *dimension_bits, IDENTIFIER)
        .agg(F.sum("count").alias("events"))
        .groupBy("total_level", *dimension_bits)
        .agg(
            F.sum("events").alias("event_count"),
            F.count(IDENTIFIER).alias("identifiers"),
        )
        .select(
            "total_level",
            _activity_date(),
            ORIGIN,
            "event_type",
            "event_count",
            "identifiers",
        )
    )


def get_top_identifiers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most active identifiers per day and origin with their event share, breaking ties by lowest ID."""
    attributed_events = filter_attributed_events(events)
    totals = attributed_events.groupBy("day", ORIGIN).agg(
        F.count("*").alias("all_events")
    )
    counts = attributed_events.groupBy("day", ORIGIN, IDENTIFIER).agg(
        F.count("*").alias("event_count")
    )
    # Spark pushes the row_number limit below the shuffle, provided no other window is computed alongside it.
    rank = F.row_number().over(
        Window.partitionBy("day", ORIGIN).orderBy(F.desc("event_count"), IDENTIFIER)
    )
    top_identifiers = counts.withColumn("activity_rank", rank).filter(
        F.col("activity_rank") <= top_n
    )
    share = (F.col("event_count") / F.col("all_events")).alias("event_share")
    return top_identifiers.join(totals, ["day", ORIGIN]).select(
        _activity_date(), ORIGIN, "activity_rank", IDENTIFIER, "event_count", share
    )


def count_rolling_active(
    events: DataFrame,
    origins: DataFrame,
    hours: HourRange,
    window_days: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Count distinct identifiers over trailing windows of `window_days` days, per origin and day in `hours`.

    An identifier is counted only through its latest active day: each active day contributes until it
    leaves the window or the next active day supersedes it. This turns distinct counts into sums.
    """
    first_day = hours.first.day_number
    last_day = hours.last.day_number
    max_window_days = max(window_days)
    scan_range = HourRange.of_days(
        (hours.first - 24 * (max_window_days - 1)).day, hours.last.day
    )
    active_days = (
        filter_attributed_events(events.filter(occurred_within(scan_range)))
        .select(ORIGIN, IDENTIFIER, "day")
        .distinct()
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy(ORIGIN, IDENTIFIER).orderBy("day")
    )
    intervals = active_days.withColumn(
        "days", F.least(next_active_day - F.col("day"), F.lit(max_window_days))
    ).groupBy(ORIGIN, "day", "days")

    counts_by_age = intervals.count().withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    metric_cols = [f"active_{days}d" for days in window_days]
    sum_exprs = [
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
        for days, name in zip(window_days, metric_cols)
    ]
    counts = counts_by_age.groupBy(
        ORIGIN, (F.col("day") + F.col("age")).alias("day")
    ).agg(*sum_exprs)
    date_spine = origins.select(
        ORIGIN, F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    )
    return (
        date_spine.join(counts, [ORIGIN, "day"], "left")
        .fillna(0, metric_cols)
        .select(_activity_date(), ORIGIN, *metric_cols)
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of identifiers first seen in the same week. Weeks start on Monday."""
    scheduled_events = filter_attributed_events(
        events.filter(F.col("occurred_at") >= hour_to_timestamp(FIRST_HOUR))
    )
    active_weeks = scheduled_events.select(
        IDENTIFIER, monday_of(F.col("day")).alias("monday")
    ).distinct()
    week_offset = (
        ((F.col("monday") - F.col("cohort")) / 7).cast("int").alias("week_offset")
    )
    return (
        active_weeks.withColumn(
            "cohort", F.min("monday").over(Window.partitionBy(IDENTIFIER))
        )
        .groupBy("cohort", week_offset)
        .agg(F.count("*").alias("active_identifiers"))
        .withColumn(
            "cohort_size",
            F.max("active_identifiers").over(Window.partitionBy("cohort")),
        )
        .select(
            format_date(F.col("cohort")).alias("cohort_week"),
            "week_offset",
            "active_identifiers",
            "cohort_size",
        )
        .withColumn("retention", F.col("active_identifiers") / F.col("cohort_size"))
    )


def summarize_identifiers(events: DataFrame) -> DataFrame:
    """Return each identifier's first and last activity, top event type, and event, day, device and origin counts."""
    dimensions = ["day", "another_id", ORIGIN, "event_type"]
    dimension_stats = (
        filter_attributed_events(events)
        .groupingSets(
            [[IDENTIFIER, dimension] for dimension in dimensions],
            IDENTIFIER,
            *dimensions,
        )
        .agg(
            F.count("*").alias("events"),
            F.min("occurred_at").alias("first"),
            F.max("occurred_at").alias("last"),
        )
    )
    # Each row now has at most one non-null dimension, so counting a dimension column gives its distinct count.
    frequency_sort_key = F.when(
        F.col("event_type").isNotNull(), F.struct(-F.col("events"), "event_type")
    )
    return dimension_stats.groupBy(IDENTIFIER).agg(
        F.min("first").alias("first_seen_at"),
        F.max("last").alias("last_seen_at"),
        F.sum(F.when(F.col("day").isNotNull(), F.col("events"))).alias("event_count"),
        F.count("day").alias("active_days"),
        F.count("another_id").alias("another_ids"),
        F.count(ORIGIN).alias("origins"),
        F.min(frequency_sort_key)["event_type"].alias("top_event_type"),
    )


def sessionize(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group events into sessions per identifier and origin, splitting on inactivity longer than `gap_minutes`.

    A time bucket of that length cannot contain a session break, so events are pre-aggregated into
    one interval per bucket and event type. This bounds the window's input even for hot keys.
    """
    session_keys = [IDENTIFIER, ORIGIN]
    gap_seconds = gap_minutes * 60
    intervals = (
        filter_attributed_events(events)
        .groupBy(
            *session_keys,
            F.floor(F.unix_seconds("occurred_at") / gap_seconds),
            "event_type",
        )
        .agg(
            F.min("occurred_at").alias("first"),
            F.max("occurred_at").alias("last"),
            F.count("*").alias("events"),
        )
    )
    window = Window.partitionBy(*session_keys).orderBy("first")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = (
        F.unix_micros("first") - F.unix_micros(previous_end) <= gap_seconds * 1_000_000
    )
    return (
        intervals.withColumn(
            "opens_at", F.when(is_same_session, None).otherwise(F.col("first"))
        )
        .withColumn("session_start", F.max("opens_at").over(window))
        .groupBy(*session_keys, "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.count_distinct("event_type").alias("event_types"),
        )
    )
