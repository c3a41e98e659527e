"""Retention and erasure: permanently delete old events after aggregation, and account data on request.

Both jobs use Spark to overwrite partition folders with the remaining rows, and record a manifest
so that an interrupted run can be completed on restart.
"""

from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.deployment import Deployment
from tallyhour.execution import create_local_df, materialize
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.rollup import roll_up, with_run_timestamp
from tallyhour.operators.warehouse import (
    add_counts,
    filter_to_partitions,
    exclude_partitions,
)
from tallyhour.partitions import Hour
from tallyhour.schemas import BIGINT, DATE, HOUR, IDENTIFIER, ORIGIN, columns
from tallyhour.sources.folders import escape_glob
from tallyhour.sources.journal import changing, get_journal_location, recover
from tallyhour.sources.tables import Table, write_folders


def retire_before(deployment: Deployment, cutoff: datetime) -> int:
    """Finalize the rollups of partitions that ended by `cutoff`, delete their events and return the partition count.

    Totals are validated against the written rollup files before any event is deleted. Late events
    for a retired hour are added to its existing counts. Events without a timestamp are retained.
    """
    last_hour = Hour.last_ended(cutoff)
    lake = deployment.lake
    table = deployment.rollups.create_if_absent()
    retired_table = deployment.retired_partitions
    with changing(lake) as change:
        # Years after 9999 are formatted with a leading "+", which sorts before every digit.
        candidate_events = lake.scan_days(
            lambda day: day is not None
            and not day.startswith("+")
            and day <= str(last_hour.day)
        )
        events = lake.with_folder_values(
            candidate_events.filter(F.col(HOUR) <= last_hour.text)
        )
        expired_partitions = change.keep(
            events.groupBy(DATE, HOUR, ORIGIN).agg(F.count("*").alias("event_count"))
        )
        partition_count = expired_partitions.count()
        if partition_count:
            existing = recover(table).read_touched(expired_partitions)
            previously_retired = filter_to_partitions(
                retired_table.read(), expired_partitions
            )
            final_rollup = with_run_timestamp(
                add_counts(
                    filter_to_partitions(existing, previously_retired), roll_up(events)
                )
            )
            written = change.swap_folders(
                table,
                exclude_partitions(existing, expired_partitions).unionByName(
                    final_rollup
                ),
            )
            _validate_totals(
                filter_to_partitions(written.read(), expired_partitions),
                expired_partitions.unionByName(previously_retired),
            )
            change.append(retired_table, expired_partitions)
            change.empty_folders(
                lake,
                lake.folder_names(
                    expired_partitions, whole_days_before=(last_hour + 1).day
                ),
            )
    return partition_count


def exclude_retired(deployment: Deployment, rows: DataFrame) -> DataFrame:
    """Filter out rows in retired partitions, since recomputing those from the lake would omit their deleted events."""
    retired_table = deployment.retired_partitions
    return (
        rows
        if retired_table.is_empty()
        else exclude_partitions(rows, retired_table.read())
    )


def erase(table: Table, identifiers: Sequence[int]) -> DataFrame:
    """Delete the given accounts' rows from a table and from the replaced and unpublished files in its journal.

    Only folders containing matching rows are rewritten. Returns `rows_before` and `rows_erased` per
    hour and origin. The deletion is idempotent.
    """
    unique_ids = create_local_df(
        table.spark,
        [{"id": identifier} for identifier in set(identifiers)],
        columns(id=BIGINT),
    )
    accounts = unique_ids.select(
        F.col("id").cast(table.schema[IDENTIFIER].dataType).alias(IDENTIFIER)
    )
    partition_columns = (
        [DATE, HOUR, ORIGIN] if DATE in table.layout.folders else [HOUR, ORIGIN]
    )
    count_exprs = F.count("*").alias("rows_before"), F.count("erased").alias(
        "rows_erased"
    )
    with changing(table) as change:
        flagged = join_dimension(
            table.read(),
            accounts.withColumn("erased", F.lit(True)),
            [IDENTIFIER],
            "left",
        )
        erasure_counts = materialize(
            flagged.groupBy(*partition_columns).agg(*count_exprs), "erasures"
        )
        affected_partitions = erasure_counts.filter(F.col("rows_erased") > 0)
        if not affected_partitions.isEmpty():
            change.rewrite_folders(
                table,
                _exclude_accounts(table.read_touched(affected_partitions), accounts),
                affected_partitions,
            )
    _erase_from_journal(table, accounts)
    return erasure_counts.drop(DATE)


def _exclude_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    return join_dimension(rows, accounts, [IDENTIFIER], "left_anti").select(
        *rows.columns
    )


def _erase_from_journal(table: Table, accounts: DataFrame) -> None:
    read_options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.parquet",
        "ignoreCorruptFiles": True,
    }
    rows = (
        table.spark.read.schema(accounts.schema)
        .options(**read_options)
        .parquet(escape_glob(get_journal_location(table).path))
    )
    rows_with_folder = rows.withColumn(
        "folder", F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    )
    for (uri,) in (
        join_dimension(rows_with_folder, accounts, [IDENTIFIER], "left_semi")
        .select("folder")
        .distinct()
        .collect()
    ):
        remaining = _exclude_accounts(
            table.spark.read.parquet(escape_glob(unquote(uri))), accounts
        )
        write_folders(materialize(remaining, "remaining"), unquote(uri), [])


def _validate_totals(rollup: DataFrame, expected: DataFrame) -> None:
    signed_counts = rollup.select(HOUR, ORIGIN, "event_count").union(
        expected.select(HOUR, ORIGIN, -F.col("event_count"))
    )
    mismatch = (
        signed_counts.groupBy(HOUR, ORIGIN)
        .agg(F.sum("event_count").alias("excess"))
        .filter(F.col("excess") != 0)
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"no event was deleted, as a rollup's total is wrong: {mismatch.asDict()}"
        )
