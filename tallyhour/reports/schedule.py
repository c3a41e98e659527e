"""Reports on scheduled partitions, run history and partitions that need reprocessing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhour.functions.times import (
    format_date,
    day_number,
    hour_to_day,
    partition_key_to_previous_hour,
    format_hour,
    format_partition_key,
)
from tallyhour.operators.grid import (
    CELL_KEYS,
    build_hour_origin_grid,
    assign_batches,
    map_steps_to_cells,
    is_step_successful,
    unfinished,
    with_event_counts,
)
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.rollup import with_hour
from tallyhour.partitions import HourRange
from tallyhour.schemas import ORIGIN
from tallyhour.sources.landing import input_prefix
from tallyhour.sources.run_log import CANCELED, FAILURE, SUCCESS


def _target_hour() -> Column:
    return format_hour(F.col("hour")).alias("target_hour")


def _target_date() -> Column:
    return format_date(hour_to_day(F.col("hour")))


def get_due_partitions(origins: DataFrame, hours: HourRange) -> DataFrame:
    """Return the target date, target hour and input prefix for each scheduled partition key and origin."""
    return build_hour_origin_grid(origins, hours).select(
        format_partition_key(F.col("hour")).alias("partition_key"),
        ORIGIN,
        _target_date().alias("target_date"),
        _target_hour(),
        input_prefix(F.col(ORIGIN), _target_date()).alias("input_prefix"),
    )


def resolve_run_keys(run_steps: DataFrame) -> DataFrame:
    """Return the validity, target hour and run count for each partition key in the run log."""
    run_counts = run_steps.groupBy("partition_key").agg(
        F.count_distinct("run_id").alias("run_count")
    )
    return run_counts.withColumn(
        "hour", partition_key_to_previous_hour(F.col("partition_key"))
    ).select(
        "partition_key",
        F.col("hour").isNotNull().alias("is_valid"),
        _target_date().alias("target_date"),
        _target_hour(),
        "run_count",
    )


def find_outages(events: DataFrame, origins: DataFrame, hours: HourRange) -> DataFrame:
    """Return scheduled partitions with no events, each with the start and duration of its outage."""
    empty_partitions = with_event_counts(
        build_hour_origin_grid(origins, hours), events, hours
    ).filter(F.col("event_count") == 0)
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies the outage.
    island_id = F.col("hour") - F.row_number().over(
        Window.partitionBy(ORIGIN).orderBy("hour")
    )
    outage_window = Window.partitionBy(ORIGIN, "stretch")
    return empty_partitions.withColumn("stretch", island_id).select(
        _target_hour(),
        ORIGIN,
        format_hour(F.min("hour").over(outage_window)).alias("outage_start"),
        F.count("*").over(outage_window).alias("outage_hours"),
    )


def get_run_status(
    run_steps: DataFrame, origins: DataFrame, hours: HourRange
) -> DataFrame:
    """Return the run count, latest status and step to resume from for each scheduled partition."""
    next_step = (
        F.when(F.bool_or(is_step_successful("load")), "done")
        .when(F.bool_or(is_step_successful("rollup")), "load")
        .when(F.bool_or(is_step_successful("ingest")), "rollup")
    )
    latest_step = F.max(F.struct("started_at", "run_id", "step_name", "status"))
    status_aggs = F.count_distinct("run_id").alias("run_count"), latest_step[
        "status"
    ].alias("last_status")
    partition_status = (
        map_steps_to_cells(run_steps)
        .groupBy(*CELL_KEYS)
        .agg(*status_aggs, next_step.alias("next_step"))
    )
    return (
        build_hour_origin_grid(origins, hours)
        .join(partition_status, CELL_KEYS, "left")
        .fillna({"run_count": 0, "next_step": "ingest"})
        .select(_target_hour(), ORIGIN, "run_count", "last_status", "next_step")
    )


def plan_backfill(
    run_steps: DataFrame, events: DataFrame, origins: DataFrame, hours: HourRange
) -> DataFrame:
    """Return the batches needed to backfill unfinished partitions, with the event count of each batch."""
    batched_partitions = assign_batches(
        with_event_counts(
            unfinished(build_hour_origin_grid(origins, hours), run_steps), events, hours
        )
    )
    return batched_partitions.groupBy(ORIGIN, "batch_no").agg(
        format_partition_key(F.min("hour")).alias("first_key"),
        format_partition_key(F.max("hour")).alias("last_key"),
        F.count("*").alias("partition_count"),
        F.sum("event_count").alias("event_count"),
    )


def find_stale_partitions(events: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Return loaded partitions with late-arriving events, received after the last successful run started."""
    # Each window is small: a run has a few steps and covers at most twelve partitions.
    steps = map_steps_to_cells(run_steps).withColumn(
        "begun_at", F.min("started_at").over(Window.partitionBy("run_id"))
    )
    last_runs = (
        steps.filter(is_step_successful("load"))
        .groupBy(*CELL_KEYS)
        .agg(F.max("begun_at").alias("last_run_at"))
    )
    return (
        join_dimension(
            with_hour(events).select(*CELL_KEYS, "received_at"), last_runs, CELL_KEYS
        )
        .groupBy(*CELL_KEYS, "last_run_at")
        .agg(
            F.count_if(F.col("received_at") > F.col("last_run_at")).alias(
                "missed_events"
            ),
            F.count("*").alias("total_events"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("missed_events") > 0)
        .select(_target_hour(), "*")
    )


def compute_step_metrics(run_steps: DataFrame) -> DataFrame:
    """Aggregate attempts, outcomes, file counts and durations by UTC start date, origin and step."""
    status = F.col("status")
    file_count = F.col("total_target_files")
    duration_seconds = F.when(
        ~F.isnan("query_duration_seconds"), F.col("query_duration_seconds")
    )
    return run_steps.groupBy(
        format_date(day_number("started_at")).alias("run_date"),
        "data_origin",
        "step_name",
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(status == SUCCESS).alias("successes"),
        F.count_if(status == FAILURE).alias("failures"),
        F.count_if(status == CANCELED).alias("cancellations"),
        F.count_if(file_count == 0).alias("empty_runs"),
        F.sum(file_count).alias("total_files"),
        F.sum(duration_seconds).alias("total_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def detect_volume_anomalies(
    events: DataFrame, origins: DataFrame, hours: HourRange, mad_threshold: float = 5
) -> DataFrame:
    """Return partitions whose event count is an outlier for their origin and hour of day.

    An outlier differs from the median by more than `mad_threshold` times the median absolute deviation
    (MAD), with the MAD floored at 1. Using medians keeps spikes and outages from skewing the baseline.
    """
    baseline_window = Window.partitionBy(ORIGIN, "hour_of_day")
    deviation = F.col("event_count") - F.col("median_count")
    return (
        with_event_counts(build_hour_origin_grid(origins, hours), events, hours)
        .withColumn("hour_of_day", F.pmod("hour", F.lit(24)))
        .withColumn("median_count", F.median("event_count").over(baseline_window))
        .withColumn(
            "median_deviation", F.median(F.abs(deviation)).over(baseline_window)
        )
        .filter(
            F.abs(deviation)
            > mad_threshold * F.greatest("median_deviation", F.lit(1.0))
        )
        .withColumn("direction", F.when(deviation > 0, "spike").otherwise("drop"))
        .select(
            _target_hour(),
            ORIGIN,
            "event_count",
            "median_count",
            "median_deviation",
            "direction",
        )
    )
