"""Helpers for streaming queries that write their micro-batches with `foreachBatch`."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhour.sources.folders import Location
from tallyhour.sources.journal import Change, apply_once
from tallyhour.sources.tables import Table


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one micro-batch per trigger, for jobs that track processed input themselves.

    Spark's file source reads each path only once, even if the file is rewritten, and ignores some file names.
    """
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch_df, batch_id)` for each micro-batch.

    On restart, Spark may replay the last batch with the same ID, so `write_batch` must be idempotent
    per ID. `every` is the trigger interval, such as "1 hour". If it is omitted, the query processes
    all available input and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers restart with each new checkpoint, so prefix the query ID to keep batch IDs unique.
        query_id = json.loads(
            Location(stream.sparkSession, f"{checkpoint}/metadata").read_text()
        )["id"]
        write_batch(batch_df, f"{query_id}-{batch_number}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(process_batch).start()


def start_journaled_stream(
    stream: DataFrame,
    checkpoint: str,
    table: Table,
    write_batch: Callable[[Change, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to `table` exactly once, via `write_batch(change, batch_df)`."""

    def write_once(batch_df: DataFrame, batch_id: str) -> None:
        apply_once(table, batch_id, lambda change: write_batch(change, batch_df))

    return start_foreach_batch(stream, checkpoint, write_once, every)
