"""Data quality checks for the rollup table, which does not enforce keys or constraints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhour.functions.times import format_hour, is_valid_hour_string
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.rollup import surrogate_key, with_hour
from tallyhour.operators.warehouse import sum_event_count
from tallyhour.schemas import (
    COUNT_TYPE,
    DATE,
    GRAIN,
    HOUR,
    IDENTIFIER,
    ORIGIN,
    RUN_TIMESTAMP,
    SURROGATE_KEY,
)


def find_key_collisions(rollup: DataFrame) -> DataFrame:
    """Return surrogate keys shared by multiple rollup rows. Merging on these keys would lose event counts."""
    per_device = rollup.groupBy(SURROGATE_KEY, "another_id").agg(
        F.count("*").alias("rows"), F.sum("event_count").alias("events")
    )
    per_key = per_device.groupBy(SURROGATE_KEY).agg(
        F.sum("rows").alias("rollup_rows"),
        F.sum("events").alias("event_count"),
        F.count("*").alias("another_ids"),
    )
    return per_key.filter(F.col("rollup_rows") > 1)


def count_invalid_rows(rollups: DataFrame) -> DataFrame:
    """For each origin, count rows with an invalid hour, date, count or key, and duplicates at the table's grain."""
    row_count = F.col("rows")
    per_grain = rollups.groupBy(*GRAIN).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("event_count") >= 1).alias("good_counts"),
        F.count_if(F.col(SURROGATE_KEY) == surrogate_key()).alias("good_keys"),
    )
    return per_grain.groupBy(ORIGIN).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_valid_hour_string(F.col(HOUR)), 0).otherwise(row_count)).alias(
            "bad_hour"
        ),
        F.sum(
            F.when(F.col(DATE) == F.substring(HOUR, 1, 10), 0).otherwise(row_count)
        ).alias("bad_date"),
        F.sum(row_count - F.col("good_counts")).alias("bad_count"),
        F.sum(row_count - F.col("good_keys")).alias("bad_key"),
        F.sum(row_count - 1).alias("surplus_rows"),
    )


def reconcile(events: DataFrame, rollups: DataFrame) -> DataFrame:
    """Compare lake and warehouse event counts per partition to detect missing, stale and duplicate loads."""
    per_hour = with_hour(events).groupBy("hour", ORIGIN).agg(F.count("*").alias("lake"))
    lake_totals = per_hour.select(
        format_hour(F.col("hour")).alias(HOUR), ORIGIN, "lake"
    )
    warehouse_totals = rollups.groupBy(HOUR, ORIGIN).agg(
        sum_event_count().alias("warehouse")
    )
    combined_totals = lake_totals.unionByName(
        warehouse_totals, allowMissingColumns=True
    )

    lake_count = F.coalesce("lake", F.lit(0))
    warehouse_count = F.coalesce("warehouse", F.lit(0)).cast(COUNT_TYPE)
    match_status = (
        F.when(F.col("warehouse").isNull(), "lake_only")
        .when(F.col("lake").isNull(), "warehouse_only")
        .when(warehouse_count > lake_count, "over")
        .when(warehouse_count < lake_count, "under")
        .otherwise("match")
    )
    return (
        combined_totals.groupBy(HOUR, ORIGIN)
        .agg(F.max("lake").alias("lake"), F.max("warehouse").alias("warehouse"))
        .select(
            HOUR,
            ORIGIN,
            lake_count.alias("lake_events"),
            warehouse_count.alias("warehouse_events"),
            (warehouse_count - lake_count).cast(COUNT_TYPE).alias("difference"),
            match_status.alias("verdict"),
        )
    )


def find_restatements(rollups: DataFrame) -> DataFrame:
    """Return groups that were added, removed or changed between consecutive loads of a partition.

    Each row is exploded into two comparisons: as the new value for its own load and as the old value for
    the next. Most partitions are loaded only once and are filtered out before full rows are shuffled.
    """
    load_keys = [HOUR, ORIGIN, RUN_TIMESTAMP]
    group_keys = [IDENTIFIER, "another_id", "event_type"]
    valid_rows = rollups.dropna(subset=load_keys)
    load_window = Window.partitionBy(HOUR, ORIGIN).orderBy(RUN_TIMESTAMP)
    adjacent_timestamps = {
        "stamp_before": F.lag(RUN_TIMESTAMP).over(load_window),
        "stamp_after": F.lead(RUN_TIMESTAMP).over(load_window),
    }
    reloads = (
        valid_rows.select(*load_keys)
        .distinct()
        .withColumns(adjacent_timestamps)
        .dropna("all", subset=list(adjacent_timestamps))
    )

    reload_timestamp = F.when(F.col("stamp_before").isNotNull(), F.col(RUN_TIMESTAMP))
    comparison_sides = F.posexplode(F.array("stamp_after", reload_timestamp)).alias(
        "side", "load_stamp"
    )
    event_count = F.coalesce("event_count", F.lit(0))
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    return (
        join_dimension(valid_rows, reloads, load_keys)
        .distinct()
        .select("*", comparison_sides)
        .filter(F.col("load_stamp").isNotNull())
        .groupBy(HOUR, ORIGIN, "load_stamp", *group_keys)
        .agg(
            F.sum(F.when(F.col("side") == 0, event_count)).alias("old_count"),
            F.sum(F.when(F.col("side") == 1, event_count)).alias("new_count"),
        )
        .filter(~old_count.eqNullSafe(new_count))
        .withColumn(
            "change_kind",
            F.when(old_count.isNull(), "added")
            .when(new_count.isNull(), "removed")
            .otherwise("changed"),
        )
    )


def count_rows_by_partition(df: DataFrame, count_column: str) -> DataFrame:
    """Count rows per hour and origin."""
    return df.groupBy(HOUR, ORIGIN).agg(F.count("*").alias(count_column))


def compute_table_totals(rollups: DataFrame) -> DataFrame:
    """Return the rollup row count (`table_rows`) and total event count (`table_events`) per hour and origin."""
    return rollups.groupBy(HOUR, ORIGIN).agg(
        F.count("*").alias("table_rows"), sum_event_count().alias("table_events")
    )


def join_partition_metrics(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine metric DataFrames that have one row per hour and origin, filling in 0 for missing partitions."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    metric_aggs = [
        F.max(name).alias(name) for name in df.columns if name not in (HOUR, ORIGIN)
    ]
    return df.groupBy(HOUR, ORIGIN).agg(*metric_aggs).fillna(0)
