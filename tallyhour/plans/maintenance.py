"""Rollup table maintenance: replays, repairs, upserts, late-arriving events and full rebuilds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.deployment import Deployment
from tallyhour.execution import materialize, session_settings
from tallyhour.functions.times import to_hour_number, parse_utc_time
from tallyhour.operators.grid import filter_events_by_cells
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.lines import BLANK, bad_lines, is_bad, is_good, parse_lines
from tallyhour.operators.rollup import (
    ROLLUP_INPUT_COLUMNS,
    get_event_partitions,
    roll_up,
    current_run_timestamp,
    with_run_timestamp,
)
from tallyhour.operators.warehouse import add_counts, get_count_columns, merge_on_grain
from tallyhour.plans.loading import overwrite_partitions
from tallyhour.reports.warehouse import reconcile
from tallyhour.schemas import GRAIN, HOUR, QUARANTINED_LINE_SCHEMA, RUN_TIMESTAMP
from tallyhour.sources.journal import Change, apply_once, changing, recover
from tallyhour.sources.landing import READ_SETTINGS, Landing
from tallyhour.sources.tables import Table


def replay(table: Table, events: DataFrame) -> str:
    """Overwrite each (hour, origin) partition present in `events` with its rollup and return the run timestamp."""
    run_timestamp = current_run_timestamp()
    overwrite_partitions(
        table, roll_up(events).withColumn(RUN_TIMESTAMP, F.lit(run_timestamp))
    )
    return run_timestamp


def repair(table: Table, events: DataFrame) -> DataFrame:
    """Replay only the (hour, origin) partitions whose total in `table` differs from their row count in `events`.

    This fixes missing, stale and duplicate loads. Partitions without events are left unchanged, since
    the table may retain more history than the lake. Returns the mismatches found.
    """
    existing = recover(table).read_touched(get_event_partitions(events))
    mismatches = materialize(
        reconcile(events, existing).filter(
            F.col("verdict").isin("lake_only", "over", "under")
        ),
        "repairs",
    )
    replay(
        table,
        filter_events_by_cells(
            events,
            mismatches.withColumn("hour", to_hour_number(parse_utc_time(F.col(HOUR)))),
        ),
    )
    return mismatches


def upsert(deployment: Deployment, events: DataFrame) -> DataFrame:
    """Merge the rollup of `events` into the rollup table, which must have one row per grain key.

    Only the partition folders that the events map to are read, and only those that change are rewritten.
    Returns every row of the merged table with its `previous_count` and `merge_action`.
    """
    table = deployment.rollups.create_if_absent()
    audit_columns = ["previous_count", "merge_action"]
    with changing(table) as change:
        affected_partitions = materialize(
            get_event_partitions(events), "merged-partitions"
        )
        merged = materialize(
            merge_on_grain(
                table.read_touched(affected_partitions),
                roll_up(events),
                current_run_timestamp(),
            ),
            "merged",
        )
        changed = merged.filter(F.col("merge_action").isin("inserted", "updated"))
        if not changed.isEmpty():
            change.swap_folders(
                table, _filter_to_affected_folders(table, merged, changed)
            )
    unaffected = table.read_untouched(affected_partitions).withColumns(
        dict(zip(audit_columns, (F.col("event_count"), F.lit("kept"))))
    )
    output_columns = [*GRAIN, "event_count", *audit_columns]
    return merged.select(*output_columns).union(unaffected.select(*output_columns))


def _filter_to_affected_folders(
    table: Table, df: DataFrame, changed: DataFrame
) -> DataFrame:
    """Return the rows of `df` that share a partition folder with any row of `changed`."""
    folder_key = F.array(*table.layout.values()).cast("array<string>").alias("folder")
    return join_dimension(
        df.select("*", folder_key),
        changed.select(folder_key).distinct(),
        ["folder"],
        "left_semi",
    ).drop("folder")


def merge_batch(
    table: Table, batch_id: str, events: DataFrame, also_count_in: str | None = None
) -> bool:
    """Incrementally merge a batch of new `events` into a rollup table. Return False if it was already applied.

    Events are counted by event time, however late they arrive. History is not recomputed: the batch is
    merged only with existing rows in the affected folders, all of which get a new run timestamp. If the
    table has count columns besides `event_count`, the one named by `also_count_in` is also incremented.
    """
    increments = {name: F.lit(0) for name in get_count_columns(table.schema.names)}
    increments.update(
        {name: F.col("event_count") for name in ("event_count", also_count_in) if name}
    )
    batch = roll_up(events).withColumns(increments)

    def write_batch(change: Change) -> None:
        merged = (
            batch
            if table.is_empty()
            else add_counts(table.read_touched(get_event_partitions(events)), batch)
        )
        change.swap_folders(table, with_run_timestamp(merged))

    return apply_once(table.create_if_absent(), batch_id, write_batch)


@dataclass(frozen=True)
class LineCounts:
    """Line counts of a rebuild by outcome. The last four fields sum to `read`."""

    read: int
    blank: int
    quarantined: int
    without_time: int
    counted: int


def get_rebuild_quarantine(deployment: Deployment) -> Table:
    """Return the table of invalid lines quarantined by the latest rebuild."""
    return deployment.table("logs/rebuild_quarantine", QUARANTINED_LINE_SCHEMA)


def rebuild_rollups(
    deployment: Deployment, landing: Landing | None = None
) -> LineCounts:
    """Overwrite the rollup table with counts recomputed from all valid lines in the landing bucket.

    Unlike the scheduled job, this drops no valid events: an invalid line is quarantined instead of
    failing its folder, and an event delivered to another day's folder is counted by its event time.
    """
    table = deployment.rollups.create_if_absent()
    log = deployment.run_log
    lines = (landing or deployment.landing).lines()
    # Keep only the rollup inputs for valid lines and the quarantine columns for invalid ones.
    quarantine_columns = [
        F.when(is_bad(), F.col(name)).alias(name)
        for name in QUARANTINED_LINE_SCHEMA.names
        if name != "reason"
    ]
    with log.step("rebuild", log.new_run(), table.path) as step, changing(
        table
    ) as change:
        with session_settings(deployment.spark, READ_SETTINGS):
            parsed = change.keep(
                parse_lines(lines).select(
                    "verdict", *ROLLUP_INPUT_COLUMNS, *quarantine_columns
                )
            )
        change.overwrite(table, with_run_timestamp(roll_up(parsed.filter(is_good()))))
        change.overwrite(
            get_rebuild_quarantine(deployment), bad_lines(parsed).hint("rebalance")
        )
        is_missing_time = F.col("occurred_at").isNull()
        outcome_conditions = (
            F.col("verdict") == BLANK,
            is_bad(),
            is_good() & is_missing_time,
            is_good() & ~is_missing_time,
        )
        line_counts = LineCounts(
            *parsed.agg(F.count("*"), *map(F.count_if, outcome_conditions)).first()
        )
        step.detail = repr(line_counts)
    return line_counts
