"""Multi-partition jobs: scheduled runs and backfills from landing files, and catch-up runs from the lake.

The run log groups partitions into runs of at most twelve, but they are computed together so that
each daily folder is parsed once rather than once per hour.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.deployment import Deployment
from tallyhour.execution import materialize, session_settings
from tallyhour.functions.times import format_partition_key, occurred_within
from tallyhour.operators.grid import (
    CELL_KEYS,
    filter_events_by_cells,
    build_hour_origin_grid,
    assign_batches,
    with_cell_partition_columns,
    never_run,
    not_run_through,
    unfinished,
)
from tallyhour.partitions import FIRST_KEY, Hour, HourRange
from tallyhour.plans.ingest import ingest_folders, build_outcome_df
from tallyhour.plans.loading import load_runs
from tallyhour.plans.retention import exclude_retired
from tallyhour.plans.staging import is_in_event_day_folder, stage_rollups
from tallyhour.reports.schedule import find_stale_partitions
from tallyhour.schemas import DATE, HOUR, ORIGIN
from tallyhour.sources.journal import require_no_pending_rewrite
from tallyhour.sources.landing import Folder, collect_folders
from tallyhour.sources.run_log import SKIPPED, SUCCESS, new_run_id

DAYS_PER_PASS = 7

# Spark packs files into tasks in descending size order. With the default 4 MB open cost, tasks get roughly
# equal numbers of files, which causes skew: the first task gets all the high-volume hours.
_SCAN_BY_SIZE = {"spark.sql.files.openCostInBytes": "256k"}

# Takes the grid cells and the run log, and returns the cells to run.
PartitionSelector = Callable[[DataFrame, DataFrame], DataFrame]


def run_schedule(
    deployment: Deployment,
    now: datetime,
    first_key: str = FIRST_KEY,
    days_per_pass: int = DAYS_PER_PASS,
) -> list[Folder]:
    """Run the hourly job for each hour that has ended by `now` and hasn't run yet, and return the failed folders.

    Only files written by `now` are read. Skipped or rejected hours count as already run and are
    left to a backfill. Interrupted runs are retried.
    """
    first = Hour.before_key(first_key)
    last = Hour.last_ended(now)
    if last < first:
        return []
    return _run_from_files(
        deployment, first, last, deployment.origins, days_per_pass, never_run, now
    )


def run_backfill(
    deployment: Deployment,
    first_key: str = FIRST_KEY,
    last_key: str | None = None,
    origins: Sequence[str] | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> list[Folder]:
    """Run the hourly job for every unfinished partition in the key range, and return the failed folders.

    A partition is finished if it was loaded after its hour ended and after its latest ingest
    succeeded. Without `last_key`, the range ends on the last day that has a landing folder.
    Each pass processes up to `days_per_pass` days with input and logs its partitions, so a
    restart repeats at most one pass. The result is the same as running each partition individually.
    """
    first = Hour.before_key(first_key)
    last = None if last_key is None else Hour.before_key(last_key)
    return _run_from_files(
        deployment,
        first,
        last,
        deployment.checked_origins(origins),
        days_per_pass,
        not_run_through,
    )


def catch_up(
    deployment: Deployment, hours: HourRange, events: DataFrame | None = None
) -> int:
    """Roll up, stage and load the partitions not marked as loaded in the run log, and return the partition count.

    Reads from the lake unless `events` is provided.
    """
    last_complete_hour = Hour.last_ended()
    runs = _plan_runs(deployment, hours, deployment.origins, unfinished)
    if events is None:
        return _roll_up_and_load(
            deployment,
            runs,
            require_no_pending_rewrite(deployment.lake).read_touched(runs),
            last_complete_hour,
        )
    return _roll_up_and_load(
        deployment,
        runs,
        filter_events_by_cells(events.filter(occurred_within(hours)), runs),
        last_complete_hour,
    )


def refresh_stale(deployment: Deployment, events: DataFrame) -> int:
    """Reprocess loaded partitions that received `events` after their last run started, and return the partition count."""
    last_complete_hour = Hour.last_ended()
    runs = _assign_runs(
        deployment, find_stale_partitions(events, deployment.run_log.read())
    )
    return _roll_up_and_load(
        deployment, runs, filter_events_by_cells(events, runs), last_complete_hour
    )


def _run_from_files(
    deployment: Deployment,
    first: Hour,
    last: Hour | None,
    origins: Sequence[str],
    days_per_pass: int,
    select_partitions: PartitionSelector,
    as_of: datetime | None = None,
) -> list[Folder]:
    last_complete_hour = Hour.last_ended(as_of)
    folders = {
        folder for folder in deployment.landing.folders() if folder.origin in origins
    }
    input_days = sorted({folder.day for folder in folders if folder.day >= first.day})

    failed_folders = []
    for pass_hours in _split_into_passes(
        first, last, input_days, days_per_pass, (last_complete_hour + 1).day
    ):
        runs = _plan_runs(deployment, pass_hours, origins, select_partitions)
        with deployment.run_log.step("ingest", runs, deployment.lake.path) as step:
            required_folders = folders.intersection(
                collect_folders(runs.withColumnRenamed(DATE, "folder_day"))
            )
            deliveries = ingest_folders(deployment, sorted(required_folders), as_of)
            outcomes = build_outcome_df(deployment.spark, deliveries)
            missing_folder_defaults = {"status": SKIPPED, "total_target_files": 0}
            step.runs = runs.join(outcomes, [ORIGIN, DATE], "left").fillna(
                missing_folder_defaults
            )
        failed_folders += [
            delivery.folder for delivery in deliveries if delivery.rejected
        ]
        if any(delivery.status == SUCCESS for delivery in deliveries):
            ingested_runs = runs.join(
                outcomes.filter(F.col("status") == SUCCESS), [ORIGIN, DATE], "left_semi"
            )
            events = (
                require_no_pending_rewrite(deployment.lake)
                .read_touched(ingested_runs)
                .filter(is_in_event_day_folder())
            )
            _roll_up_and_load(deployment, ingested_runs, events, last_complete_hour)
    return failed_folders


def _plan_runs(
    deployment: Deployment,
    hours: HourRange,
    origins: Sequence[str],
    select_partitions: PartitionSelector,
) -> DataFrame:
    return _assign_runs(
        deployment,
        select_partitions(
            build_hour_origin_grid(deployment.origin_frame(origins), hours),
            deployment.run_log.read(),
        ),
    )


def _assign_runs(deployment: Deployment, cells: DataFrame) -> DataFrame:
    """Assign grid cells to new runs. The result is materialized so that later run log appends don't change it."""
    run_columns = {
        "run_id": F.xxhash64(F.lit(new_run_id()), ORIGIN, "batch_no"),
        "partition_key": format_partition_key(F.col("hour")),
        "data_origin": F.col(ORIGIN),
        "target_hour": F.col(HOUR),
    }
    return materialize(
        assign_batches(
            exclude_retired(
                deployment, with_cell_partition_columns(cells.select(*CELL_KEYS))
            )
        ).withColumns(run_columns),
        "runs",
    )


def _roll_up_and_load(
    deployment: Deployment, runs: DataFrame, events: DataFrame, last_complete_hour: Hour
) -> int:
    """Roll up and load the partitions in `runs`, and return the partition count. Empty partitions are logged too."""
    partition_count = runs.count()
    if partition_count:
        with session_settings(deployment.spark, _SCAN_BY_SIZE):
            stage_rollups(deployment, events, runs)
            load_runs(deployment, runs, last_complete_hour)
    return partition_count


def _split_into_passes(
    first: Hour,
    last: Hour | None,
    input_days: Sequence[date],
    days_per_pass: int,
    today: date,
) -> list[HourRange]:
    """Split the range into passes of up to `days_per_pass` input days. Empty days add no cost and join the preceding pass."""
    if last is None:
        # A folder can be dated far in the future. It gets its own pass, but the days in between aren't due and aren't logged.
        due_days = [day for day in input_days if day <= max(today, first.day)]
        future_passes = [
            HourRange.of_days(day, day) for day in input_days[len(due_days) :]
        ]
        return (
            _split_into_passes(
                first, Hour.first_of(due_days[-1]) + 23, due_days, days_per_pass, today
            )
            if due_days
            else []
        ) + future_passes
    boundaries = [
        Hour.first_of(day)
        for day in input_days[days_per_pass::days_per_pass]
        if day <= last.day
    ]
    return [
        HourRange(start, end - 1)
        for start, end in pairwise([first, *boundaries, last + 1])
    ]
