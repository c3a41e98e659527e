"""Deduplicate, cast and merge rollup rows. Keys are compared as exact strings, using null-safe equality."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.functions.text import parse_digits
from tallyhour.functions.times import parse_date, parse_utc_time
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.rollup import surrogate_key
from tallyhour.schemas import (
    COUNT_TYPE,
    DATE,
    GRAIN,
    HOUR,
    IDENTIFIER,
    ORIGIN,
    RUN_TIMESTAMP,
    SURROGATE_KEY,
    WAREHOUSE_ROLLUP_SCHEMA,
)

# Grain columns, highest cardinality first, so most sort comparisons resolve within the first few bytes.
_SORT_KEYS = ("another_id", IDENTIFIER, HOUR, "event_type", ORIGIN, DATE)


def sum_event_count() -> Column:
    """Sum `event_count`, treating null as 0."""
    return F.coalesce(F.sum("event_count"), F.lit(0)).cast(COUNT_TYPE)


def get_latest_loads(rollups: DataFrame) -> DataFrame:
    """Return the distinct rows with the latest run timestamp for each hour and origin. Null timestamps sort lowest."""
    latest = rollups.groupBy(HOUR, ORIGIN).agg(
        F.max(RUN_TIMESTAMP).alias(RUN_TIMESTAMP)
    )
    # Joining on a struct makes the comparison of its fields null-safe.
    load_key = F.struct(HOUR, ORIGIN, RUN_TIMESTAMP).alias("load")
    latest_rows = join_dimension(
        rollups.select("*", load_key), latest.select(load_key), ["load"], "left_semi"
    )
    return latest_rows.select(*WAREHOUSE_ROLLUP_SCHEMA.names).distinct()


def get_latest_per_grain(rollups: DataFrame) -> DataFrame:
    """Deduplicate by grain, keeping the latest run timestamp and breaking ties by highest count. Nulls sort lowest."""
    latest = F.max(F.struct(RUN_TIMESTAMP, "event_count", SURROGATE_KEY)).alias(
        "latest"
    )
    return (
        rollups.groupBy(*_SORT_KEYS)
        .agg(latest)
        .select(*GRAIN, "latest.*")
        .select(*WAREHOUSE_ROLLUP_SCHEMA.names)
    )


def filter_to_partitions(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the rows whose hour and origin appear in `partitions`."""
    return _join_on_partition(df, partitions, "left_semi")


def exclude_partitions(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the rows whose hour and origin do not appear in `partitions`."""
    return _join_on_partition(df, partitions, "left_anti")


def _join_on_partition(df: DataFrame, partitions: DataFrame, how: str) -> DataFrame:
    join_key = F.struct(HOUR, ORIGIN).alias("partition")
    return join_dimension(
        df.select("*", join_key),
        partitions.select(join_key).distinct(),
        ["partition"],
        how,
    ).drop("partition")


def merge_on_grain(
    target: DataFrame, source: DataFrame, run_timestamp: str
) -> DataFrame:
    """Upsert the counts from `source` into `target`. Both must be unique on the grain.

    Adds `previous_count` and `merge_action`, which is `inserted`, `updated`, `unchanged`, or `kept`
    for rows missing from the source. Inserted and updated rows get `run_timestamp` and a recomputed surrogate key.
    """
    existing = target.withColumn("existed", F.lit(True)).alias("old")
    incoming = source.select(
        *GRAIN, F.col("event_count").cast(COUNT_TYPE).alias("new_count")
    ).alias("new")
    join_condition = [
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in _SORT_KEYS
    ]
    action = (
        F.when(F.col("existed").isNull(), "inserted")
        .when(F.col("new_count").isNull(), "kept")
        .when(F.col("event_count") == F.col("new_count"), "unchanged")
        .otherwise("updated")
    )
    merged = existing.join(incoming, join_condition, "full").select(
        *[F.coalesce(f"old.{name}", f"new.{name}").alias(name) for name in GRAIN],
        F.coalesce("new_count", "event_count").alias("event_count"),
        RUN_TIMESTAMP,
        SURROGATE_KEY,
        F.col("event_count").alias("previous_count"),
        action.alias("merge_action"),
    )
    is_changed = F.col("merge_action").isin("inserted", "updated")
    updates = {RUN_TIMESTAMP: F.lit(run_timestamp), SURROGATE_KEY: surrogate_key()}
    return merged.withColumns(
        {
            name: F.when(is_changed, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def get_count_columns(column_names: Sequence[str]) -> list[str]:
    """Return the rollup columns that are summed when rows are merged."""
    return [name for name in column_names if name.endswith("_count")]


def add_counts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Sum the counts of the `existing` and `batch` rollups by grain. Run timestamps are dropped."""
    count_columns = get_count_columns(existing.columns)
    combined = existing.select(*GRAIN, *count_columns).union(
        batch.select(*GRAIN, *count_columns)
    )
    sums = [F.sum(name).alias(name) for name in count_columns]
    return (
        combined.groupBy(*GRAIN).agg(*sums).withColumn(SURROGATE_KEY, surrogate_key())
    )


def cast_rollup_columns(rollups: DataFrame) -> DataFrame:
    """Cast the string columns to dates, timestamps and integers.

    Values that cannot be cast become null and are counted in the row's `failed_conversions`.
    """
    date = F.col(DATE)
    date_from_timestamp = F.when(
        parse_utc_time(date).isNotNull(), F.substring(date, 1, 10).try_cast("date")
    )
    conversions = {
        "occurred_date": (DATE, F.coalesce(parse_date(date), date_from_timestamp)),
        "occurred_hour": (HOUR, parse_utc_time(F.col(HOUR))),
        IDENTIFIER: (IDENTIFIER, parse_digits(F.col(IDENTIFIER), "bigint")),
        "another_id": ("another_id", parse_digits(F.col("another_id"), "bigint")),
        "event_count": ("event_count", F.col("event_count").try_cast("bigint")),
        "stamped_at": (RUN_TIMESTAMP, parse_utc_time(F.col(RUN_TIMESTAMP))),
    }
    converted = rollups.select(
        *[value.alias(name) for name, (_, value) in conversions.items()],
        "event_type",
        ORIGIN,
        _count_non_null([source for source, _ in conversions.values()]).alias("given"),
    )
    return converted.select(
        "occurred_date",
        "occurred_hour",
        IDENTIFIER,
        "another_id",
        "event_type",
        "event_count",
        ORIGIN,
        "stamped_at",
        (F.col("given") - _count_non_null(list(conversions))).alias(
            "failed_conversions"
        ),
    )


def _count_non_null(column_names: list[str]) -> Column:
    return reduce(add, [F.col(name).isNotNull().cast("int") for name in column_names])


def roll_up_daily(rollups: DataFrame) -> DataFrame:
    """Aggregate the latest load of each hour into daily totals, with the number of `active_hours`."""
    daily_grain = ["activity_date", IDENTIFIER, "another_id", "event_type", ORIGIN]
    aggregations = sum_event_count().alias("event_count"), F.count_distinct(HOUR).alias(
        "active_hours"
    )
    # Groups have about one row per hour, so a single shuffle can serve both phases of the distinct count.
    hourly = (
        get_latest_loads(rollups)
        .withColumn("activity_date", F.substring(DATE, 1, 10))
        .repartition(*daily_grain)
    )
    return hourly.groupBy(*daily_grain).agg(*aggregations)
