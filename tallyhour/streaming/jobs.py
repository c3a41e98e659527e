"""Structured Streaming jobs.

These jobs don't use watermarks, which would drop events that arrive days late. State about past
events is kept in the output tables, and each batch reads only the partitions it affects, so the
state store doesn't grow with event history.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from pyspark.sql.streaming import StreamingQuery

from tallyhour.deployment import ROLLUP_TABLE, Deployment
from tallyhour.execution import fits_broadcast, session_settings
from tallyhour.operators.lines import (
    extract_good_events,
    parse_lines,
    with_partition_columns,
)
from tallyhour.operators.rollup import ROLLUP_INPUT_COLUMNS
from tallyhour.operators.staged import FILE_VERSION_COLUMNS, path_matches
from tallyhour.operators.warehouse import sum_event_count
from tallyhour.plans.ingest import append_deliveries, append_lines
from tallyhour.plans.loading import append_files
from tallyhour.plans.maintenance import merge_batch
from tallyhour.reports.events import compute_origin_freshness
from tallyhour.schemas import (
    BIGINT,
    COUNT_TYPE,
    EVENT_SCHEMA,
    HOUR,
    TIMESTAMP,
    ORIGIN,
    PARTITION_SCHEMA,
    RECEIVED_EVENT_SCHEMA,
    STRING,
    columns,
)
from tallyhour.sources.journal import Change
from tallyhour.sources.stage import ROLLUP_FILE_PATTERN, Stage
from tallyhour.sources.tables import BY_DATE_HOUR_ORIGIN, BY_ORIGIN, Table
from tallyhour.streaming.batches import (
    start_foreach_batch,
    start_journaled_stream,
    create_trigger_stream,
)

# Deduplication key: rows that match on these columns are deliveries of the same event.
EVENT_IDENTITY = [*EVENT_SCHEMA.names, ORIGIN]

# Target number of incoming events plus stored digests per task, small enough to sort in memory.
_EVENTS_PER_TASK = 400_000

_UNIQUE_EVENT = columns(
    RECEIVED_EVENT_SCHEMA, PARTITION_SCHEMA, event_digest=BinaryType()
)
_RECEIPT = columns(
    occurred_at_hour_utc=STRING,
    event_origin=STRING,
    file_count=BIGINT,
    row_count=BIGINT,
    event_count=COUNT_TYPE,
)
_ORIGIN_STATUS = columns(
    event_origin=STRING,
    source=STRING,
    event_count=BIGINT,
    last_received_at=TIMESTAMP,
    newest_event_at=TIMESTAMP,
    late_events=BIGINT,
)


def read_event_stream(deployment: Deployment) -> DataFrame:
    """Stream the events parsed from valid lines in the landing bucket, as input for the jobs below."""
    return extract_good_events(parse_lines(deployment.landing.stream()))


def start_ingest(
    deployment: Deployment,
    lines: DataFrame,
    add_file_metadata: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream of landing lines to the lake exactly once, quarantining invalid lines.

    If the lines lack source file and folder columns, pass `add_file_metadata` to add them to each batch.
    """

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        append_lines(deployment, change, add_file_metadata(batch_df))

    return start_journaled_stream(
        lines,
        deployment.path("checkpoints/ingest"),
        deployment.lake,
        write_batch,
        every,
    )


def watch_bucket(deployment: Deployment, every: str | None = None) -> StreamingQuery:
    """Poll the landing bucket on each trigger and ingest each new file exactly once, regardless of its name."""
    checkpoint = deployment.path("checkpoints/bucket")
    return start_foreach_batch(
        create_trigger_stream(deployment.spark),
        checkpoint,
        lambda *_: append_deliveries(deployment),
        every,
    )


def start_rollup(
    deployment: Deployment, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the rollup table by merging each batch's counts into the affected partitions."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        merge_batch(deployment.rollups, batch_id, batch_df)

    # Select columns up front, because Spark can't prune them across the foreachBatch boundary.
    return start_foreach_batch(
        events.select(*ROLLUP_INPUT_COLUMNS),
        deployment.path("checkpoints/rollup"),
        write_batch,
        every,
    )


def start_load(
    deployment: Deployment,
    stage: Stage,
    listing: DataFrame,
    pattern: str = ROLLUP_FILE_PATTERN,
    every: str | None = None,
) -> StreamingQuery:
    """Append the staged files in a streaming `listing` to the rollup table, using the batch load's logic."""

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        _load_with_receipts(deployment, change, stage, batch_df, pattern)

    table = deployment.rollups.create_if_absent()
    return start_journaled_stream(
        listing, deployment.path("checkpoints/load"), table, write_batch, every
    )


def watch_stage(
    deployment: Deployment, pattern: str = ROLLUP_FILE_PATTERN, every: str | None = None
) -> StreamingQuery:
    """Poll the deployment's stage on each trigger and load the file versions that aren't in the load history.

    A skipped file is therefore retried only after it has changed.
    """
    stage = deployment.stage
    table = deployment.rollups.create_if_absent()

    def write_batch(change: Change, _: DataFrame) -> None:
        attempted_df = deployment.load_history.read().filter(
            F.col("target_table") == ROLLUP_TABLE
        )
        pending_df = (
            stage.listing()
            .filter(path_matches(pattern))
            .join(attempted_df, FILE_VERSION_COLUMNS, "left_anti")
        )
        if not pending_df.isEmpty():
            _load_with_receipts(deployment, change, stage, pending_df, pattern)

    return start_journaled_stream(
        create_trigger_stream(deployment.spark),
        deployment.path("checkpoints/stage"),
        table,
        write_batch,
        every,
    )


def _load_with_receipts(
    deployment: Deployment,
    change: Change,
    stage: Stage,
    listing: DataFrame,
    pattern: str,
) -> None:
    loaded_df = append_files(deployment, change, stage, listing, pattern, ROLLUP_TABLE)
    agg_exprs = F.count_distinct("stage_file_id"), F.count("*"), sum_event_count()
    change.append(
        _get_receipts_table(deployment),
        loaded_df.groupBy(HOUR, ORIGIN).agg(*agg_exprs).toDF(*_RECEIPT.names),
    )


def get_load_totals_by_partition(deployment: Deployment) -> DataFrame:
    """Return the streaming load's file, row and event counts for each hour and origin."""
    agg_exprs = F.sum("file_count"), F.sum("row_count"), sum_event_count()
    return (
        _get_receipts_table(deployment)
        .read()
        .groupBy(HOUR, ORIGIN)
        .agg(*agg_exprs)
        .toDF(*_RECEIPT.names)
    )


def _get_receipts_table(deployment: Deployment) -> Table:
    return deployment.table("logs/load_receipts", _RECEIPT)


def unique_events(deployment: Deployment) -> Table:
    """Return the output table of `start_dedup`."""
    return deployment.table("lake/unique_events", _UNIQUE_EVENT, BY_DATE_HOUR_ORIGIN)


def start_dedup(
    deployment: Deployment, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events into `unique_events`, no matter how far apart the duplicates arrive.

    Duplicates share an event time and origin, so they always fall in the same partition. Only the
    digests of the affected partitions are read. A single shuffle by hour co-locates them with the
    batch and also distributes the new events for the partitioned write.
    """
    table = unique_events(deployment)

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        incoming_df = change.keep(
            with_partition_columns(batch_df.select(*RECEIVED_EVENT_SCHEMA.names))
        )
        existing_df = table.read_touched(incoming_df).select(HOUR, "event_digest")
        if fits_broadcast(incoming_df) and incoming_df.count() <= _EVENTS_PER_TASK:
            digests_df = incoming_df.select(_event_digest().alias("event_digest"))
            existing_df = change.keep(
                existing_df.join(F.broadcast(digests_df), "event_digest", "left_semi")
            )
        hourly_counts_df = change.keep(
            incoming_df.select(HOUR)
            .union(existing_df.select(HOUR))
            .groupBy(HOUR)
            .count()
        )
        change.append_unshuffled(
            table,
            _deduplicate_deliveries(
                _repartition_by_hour(incoming_df, existing_df, hourly_counts_df)
            ),
        )

    return start_journaled_stream(
        events, deployment.path("checkpoints/dedup"), table, write_batch, every
    )


def _repartition_by_hour(
    incoming_df: DataFrame, existing_df: DataFrame, hourly_counts_df: DataFrame
) -> DataFrame:
    """Union incoming events with existing digests and repartition by hour and `slice`.

    `hourly_counts_df` holds the combined row counts of both inputs. Hours too large for one task are
    salted by digest, and their duplicates are pre-aggregated so that a hot key can't overload a task.
    Incoming events are shuffled without their digests, which don't compress.
    """
    num_slices = F.col("slices")
    skewed_hours_df = hourly_counts_df.select(
        F.col(HOUR).alias("crowded"),
        F.ceil(F.col("count") / _EVENTS_PER_TASK).alias("slices"),
    )
    skewed_hours_df, is_same_hour = F.broadcast(
        skewed_hours_df.filter(num_slices > 1)
    ), F.col(HOUR).eqNullSafe(F.col("crowded"))
    incoming_df, existing_df = (
        rows.join(skewed_hours_df, is_same_hour, "left")
        for rows in (incoming_df, existing_df)
    )

    def select_with_salt(
        rows: DataFrame, digest: Column, *column_names: str
    ) -> DataFrame:
        return rows.select(
            *column_names,
            HOUR,
            F.when(
                num_slices.isNotNull(), F.pmod(F.xxhash64(digest), num_slices)
            ).alias("slice"),
        )

    skewed_groups = incoming_df.filter(num_slices.isNotNull()).groupBy(
        *EVENT_IDENTITY, HOUR, num_slices
    )
    event_dfs = incoming_df.filter(num_slices.isNull()), skewed_groups.agg(
        F.min("received_at").alias("received_at")
    )
    unsalted_df, salted_df = (
        select_with_salt(df, _event_digest(), *RECEIVED_EVENT_SCHEMA.names)
        for df in event_dfs
    )
    rows = unsalted_df.union(salted_df).unionByName(
        select_with_salt(existing_df, F.col("event_digest"), "event_digest"), True
    )
    num_tasks = math.ceil(
        (hourly_counts_df.agg(F.sum("count")).first()[0] or 0) / _EVENTS_PER_TASK
    )
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), HOUR, "slice"
    )


def _deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    """Return the earliest delivery of each event not already stored, given the output of `_repartition_by_hour`."""
    dedup_cols = {
        "is_new": F.isnull("event_digest"),
        "event_digest": F.coalesce("event_digest", _event_digest()),
    }
    delivery_rank = F.row_number().over(
        Window.partitionBy("event_digest", HOUR, "slice").orderBy(
            "is_new", "received_at"
        )
    )
    ranked_df = rows.withColumns(dedup_cols).withColumn("delivery", delivery_rank)
    return with_partition_columns(
        ranked_df.filter((F.col("delivery") == 1) & F.col("is_new"))
    )


def _event_digest() -> Column:
    """Return the SHA-256 of the deduplication key. Values are length-prefixed so their concatenation is unambiguous."""
    string_cols = [
        (F.unix_micros(name) if name == "occurred_at" else F.col(name)).cast("string")
        for name in EVENT_IDENTITY
    ]
    prefixed_cols = [
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    ]
    return F.unhex(
        F.sha2(F.concat(*[F.coalesce(col, F.lit("-")) for col in prefixed_cols]), 256)
    )


def origin_status(deployment: Deployment) -> Table:
    """Return the output table of `start_freshness`."""
    return deployment.table("logs/origin_status", _ORIGIN_STATUS, BY_ORIGIN)


def start_freshness(
    deployment: Deployment,
    events: DataFrame,
    every: str | None = None,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Keep `origin_status` up to date, with running totals per origin and source in Spark's checkpointed state.

    Each state partition writes one file per batch. A small `state_partitions` is enough unless producers
    send millions of distinct sources. The value can't be changed after the query's first start.
    """

    def write_batch(totals_df: DataFrame, _: str) -> None:
        origin_status(deployment).replace_folders(totals_df)

    checkpoint = deployment.path("checkpoints/freshness")
    with session_settings(
        events.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        return start_foreach_batch(
            compute_origin_freshness(events), checkpoint, write_batch, every, "complete"
        )
