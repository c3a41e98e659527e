"""The grid of expected partitions. Each cell is a row with an `hour` number and an `event_origin`.

Grid size depends on the time range rather than event volume, so per-origin window partitions stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhour.functions.times import (
    format_date,
    hour_to_day,
    partition_key_to_previous_hour,
    to_hour_number,
    format_hour,
    occurred_within,
)
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.rollup import with_hour
from tallyhour.partitions import PARTITIONS_PER_RUN, HourRange
from tallyhour.schemas import DATE, HOUR, ORIGIN

CELL_KEYS = ["hour", ORIGIN]


def build_hour_origin_grid(origins: DataFrame, hours: HourRange) -> DataFrame:
    """Return one row for each combination of hour and origin."""
    hour_numbers = F.sequence(
        F.lit(hours.first.number).cast("long"), F.lit(hours.last.number).cast("long")
    )
    return origins.select(F.explode(hour_numbers).alias("hour"), ORIGIN)


def with_cell_partition_columns(cells: DataFrame) -> DataFrame:
    """Add the date and hour partition columns as strings."""
    return cells.withColumns(
        {
            DATE: format_date(hour_to_day(F.col("hour"))),
            HOUR: format_hour(F.col("hour")),
        }
    )


def map_steps_to_cells(run_steps: DataFrame) -> DataFrame:
    """Add the hour and origin that each logged step processed, dropping steps with an invalid partition key."""
    keyed_steps = run_steps.withColumns(
        {
            "hour": partition_key_to_previous_hour(F.col("partition_key")),
            ORIGIN: F.col("data_origin"),
        }
    )
    return keyed_steps.filter(F.col("hour").isNotNull())


def is_step_successful(step_name: str) -> Column:
    return (F.col("step_name") == step_name) & (F.col("status") == "SUCCESS")


def unfinished(cells: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Return the cells with no successful load in the run log."""
    return cells.join(
        map_steps_to_cells(run_steps.filter(is_step_successful("load"))).select(
            *CELL_KEYS
        ),
        CELL_KEYS,
        "left_anti",
    )


def not_run_through(cells: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Return the cells whose latest ingest did not succeed or was not followed by a successful load.

    A load alone doesn't prove the landing files were ingested: a catch-up logs one for whatever is in the lake.
    """

    def latest_start_time(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("started_at")))

    last_attempt = latest_start_time(
        (F.col("step_name") == "ingest") & F.col("status").isin("SUCCESS", "FAILURE")
    )
    is_complete = (latest_start_time(is_step_successful("ingest")) >= last_attempt) & (
        latest_start_time(is_step_successful("load")) >= last_attempt
    )
    return cells.join(
        map_steps_to_cells(run_steps)
        .groupBy(*CELL_KEYS)
        .agg(is_complete.alias("done"))
        .filter("done"),
        CELL_KEYS,
        "left_anti",
    )


def get_run_outcomes(run_steps: DataFrame) -> DataFrame:
    """Return the `outcome` of each cell with a completed run, in order of precedence: `loaded`, `failed`, `skipped`.

    A failure is terminal only if the ingest rejected its folder. An interrupted ingest has no file count.
    """
    is_terminal_ingest = (F.col("step_name") == "ingest") & F.col(
        "total_target_files"
    ).isNotNull()
    outcome = (
        F.when(F.bool_or(is_step_successful("load")), "loaded")
        .when(F.bool_or(is_terminal_ingest & (F.col("status") == "FAILURE")), "failed")
        .when(F.bool_or(is_terminal_ingest & (F.col("status") == "SKIPPED")), "skipped")
    )
    # A run that started before its hour ended does not replace the scheduled run.
    eligible_steps = map_steps_to_cells(run_steps).filter(
        to_hour_number("started_at") > F.col("hour")
    )
    return (
        eligible_steps.groupBy(*CELL_KEYS)
        .agg(outcome.alias("outcome"))
        .filter(F.col("outcome").isNotNull())
    )


def never_run(cells: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Return the cells with no outcome in `get_run_outcomes`."""
    return cells.join(get_run_outcomes(run_steps), CELL_KEYS, "left_anti")


def assign_batches(cells: DataFrame, batch_size: int = PARTITIONS_PER_RUN) -> DataFrame:
    """Add a zero-based `batch_no` that groups each origin's hours, in ascending order, into batches of `batch_size`."""
    row_index = F.row_number().over(Window.partitionBy(ORIGIN).orderBy("hour")) - 1
    return cells.withColumn("batch_no", F.floor(row_index / batch_size))


def with_event_counts(
    cells: DataFrame, events: DataFrame, hours: HourRange
) -> DataFrame:
    """Add each cell's `event_count`, 0 if it has no events. All cells must lie within `hours`."""
    counts = (
        with_hour(events.filter(occurred_within(hours)))
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("event_count"))
    )
    return cells.join(counts, CELL_KEYS, "left").fillna(0, ["event_count"])


def filter_events_by_cells(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the events whose hour and origin match one of `cells`."""
    return join_dimension(
        with_hour(events), cells.select(*CELL_KEYS), CELL_KEYS, "left_semi"
    ).drop("hour")
