"""Audience estimates from mergeable sketches, whose size is bounded regardless of identifier cardinality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.functions.times import (
    format_date,
    hour_to_day,
    first_of_month,
    to_hour_number,
    monday_of,
)
from tallyhour.reports.activity import filter_attributed_events
from tallyhour.schemas import IDENTIFIER, ORIGIN

# Log2 of the sketch size. Gives a standard error of about 0.8%.
_SKETCH_BITS = 14

# Tracking this many items keeps the frequency error below 0.02% of the total event count.
_MAX_ITEMS_TRACKED = 20_000

# Each scan task emits one sketch per group. With few groups, sketches are first merged in this many salt buckets.
_MERGE_BUCKETS = 256


def build_hourly_sketches(events: DataFrame) -> DataFrame:
    """Compute `event_count` and a HyperLogLog sketch of `identifiers` (at most 17 KB) per `hour` and origin."""
    return (
        filter_attributed_events(events)
        .groupBy(to_hour_number("occurred_at").alias("hour"), ORIGIN)
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(IDENTIFIER, _SKETCH_BITS).alias("identifiers"),
        )
    )


def estimate_active_by_period(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into event counts and distinct identifier estimates per origin by day, week and month."""
    day = hour_to_day(F.col("hour"))
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        monday_of(day),
        F.lit("month"),
        first_of_month(day),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("identifiers"))
    return (
        sketches.select("*", F.explode(periods).alias("period_kind", "first_day"))
        .groupBy(
            ORIGIN, "period_kind", format_date(F.col("first_day")).alias("period_start")
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            estimate.alias("approx_identifiers"),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find identifiers with roughly `min_share` or more of their origin's events, using a frequent-items sketch."""
    max_candidates = int(1 / min_share) + _MAX_ITEMS_TRACKED // 100
    max_items_tracked = F.lit(_MAX_ITEMS_TRACKED)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(IDENTIFIER), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_identifiers = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_candidates)
    )
    return (
        _with_merge_bucket(events.filter(F.col(IDENTIFIER).isNotNull()))
        .groupBy(ORIGIN, "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("events"))
        .groupBy(ORIGIN)
        .agg(top_identifiers.alias("leaders"), F.sum("events").alias("origin_events"))
        .select(
            ORIGIN,
            F.inline("leaders").alias(IDENTIFIER, "approx_events"),
            "origin_events",
        )
        .filter(F.col("approx_events") >= min_share * F.col("origin_events"))
    )


def estimate_origin_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of active identifiers per week and pair of origins.

    The self-join runs only on the theta sketches, one per week and origin. They support direct
    intersection, which is more accurate than inclusion-exclusion on the estimates.
    """
    weekly_sketches = (
        _with_merge_bucket(filter_attributed_events(events))
        .groupBy(monday_of(F.col("day")).alias("monday"), ORIGIN, "lane")
        .agg(F.theta_sketch_agg(IDENTIFIER, _SKETCH_BITS).alias("sketch"))
        .groupBy("monday", ORIGIN)
        .agg(F.theta_union_agg("sketch", _SKETCH_BITS))
    )
    union_size = _estimate_distinct(F.theta_union("a", "b", _SKETCH_BITS))
    intersection_size = F.least(
        _estimate_distinct(F.theta_intersection("a", "b")), union_size
    )
    return (
        weekly_sketches.toDF("monday", "origin_a", "a")
        .join(weekly_sketches.toDF("monday", "origin_b", "b"), "monday")
        .filter(F.col("origin_a") < F.col("origin_b"))
        .select(
            format_date(F.col("monday")).alias("week_start"),
            "origin_a",
            "origin_b",
            union_size.alias("approx_either"),
            intersection_size.alias("approx_both"),
        )
    )


def _with_merge_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)


def _estimate_distinct(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("long")
