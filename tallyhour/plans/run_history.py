"""Run log cleanup and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.operators.grid import is_step_successful
from tallyhour.sources.journal import changing
from tallyhour.sources.run_log import CANCELED, RunLog


def find_canceled_runs(run_steps: DataFrame) -> DataFrame:
    """Return the `run_id` of each canceled run that has no successful load step."""
    canceled_before_load = F.bool_or(F.col("status") == CANCELED) & ~F.bool_or(
        is_step_successful("load")
    )
    return (
        run_steps.groupBy("run_id")
        .agg(canceled_before_load.alias("gave_up"))
        .filter("gave_up")
        .select("run_id")
    )


def purge_canceled(log: RunLog, dry_run: bool = True) -> int:
    """Count the canceled runs and, unless `dry_run` is set, delete all their steps from the log.

    A canceled backfill leaves thousands of these runs. Completed partitions remain complete after the purge.
    The log is rewritten, which also compacts its small files, so no other job may run concurrently.
    """
    steps = log.read()
    canceled = find_canceled_runs(steps)
    count = canceled.count()
    if count and not dry_run:
        with changing(log.table) as change:
            change.overwrite(
                log.table, steps.join(canceled, "run_id", "left_anti").hint("rebalance")
            )
    return count


def compact_log(log: RunLog) -> None:
    """Compact the log's small files (one per step) to keep reads fast. No other job may run concurrently."""
    if not log.table.is_empty():
        with changing(log.table) as change:
            change.overwrite(log.table, log.read().hint("rebalance"))
