"""Pipeline step 2: aggregate lake events and export the rollups to the stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.deployment import Deployment
from tallyhour.operators.rollup import roll_up, with_run_timestamp
from tallyhour.schemas import DATE, HOUR, ORIGIN
from tallyhour.sources.journal import require_no_pending_rewrite
from tallyhour.sources.landing import input_prefix
from tallyhour.sources.tables import FILE_SLOT


def is_in_event_day_folder() -> Column:
    """Return a predicate for lake events delivered to the landing folder for their event date.

    Scheduled runs count only these events, so results don't depend on which other folders were already ingested.
    """
    return F.col("object_key").startswith(input_prefix(F.col(ORIGIN), F.col(DATE)))


def build_partition_df(
    run: DataFrame, target_date: str, target_hour: str, origin: str
) -> DataFrame:
    """Add the date, hour and origin partition columns to `run`."""
    return run.withColumns(
        {DATE: F.lit(target_date), HOUR: F.lit(target_hour), ORIGIN: F.lit(origin)}
    )


def stage_rollups(
    deployment: Deployment, events: DataFrame, runs: DataFrame | None = None
) -> None:
    """Roll up `events` and stage the result by hour and origin, overwriting only the affected partitions.

    If given, `runs` get the step logged and their partitions without events cleared. Otherwise a new run is logged.
    """
    log = deployment.run_log
    stage = deployment.staged_rollups
    with log.step("rollup", log.new_run() if runs is None else runs, stage.path):
        stage.replace_folders(
            with_run_timestamp(roll_up(events)), runs, sole_writer=True
        )


def stage_partition(
    deployment: Deployment,
    target_date: str,
    target_hour: str,
    origin: str,
    run: DataFrame | None = None,
    one_file: bool = False,
    own_folder_only: bool = False,
) -> DataFrame:
    """Roll up and stage a single lake partition without scanning any others, and return the staged rows.

    With `one_file`, aggregation still runs in parallel but a single task writes the result.
    Otherwise a large rollup is written as multiple files.
    """
    log = deployment.run_log
    stage = deployment.staged_rollups
    if run is None:
        run = log.new_run(data_origin=origin, target_hour=target_hour)
    with log.step("rollup", run, stage.path) as step:
        events = require_no_pending_rewrite(deployment.lake, [origin]).read_folder(
            target_date, target_hour, origin
        )
        step.total_target_files = len(events.inputFiles())
        rollup = with_run_timestamp(
            roll_up(
                events.filter(is_in_event_day_folder()) if own_folder_only else events
            )
        )
        partition = build_partition_df(run, target_date, target_hour, origin)
        stage.replace_folders(
            rollup.withColumn(FILE_SLOT, F.lit(0)) if one_file else rollup, partition
        )
        staged = stage.read_folder(target_date, target_hour, origin)
        step.location = next(
            (file.rpartition("/")[0] for file in staged.inputFiles()), stage.path
        )
    return staged
