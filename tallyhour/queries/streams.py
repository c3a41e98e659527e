"""Queries that run each streaming job over a full table in micro-batches and read its output on completion."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhour.operators.rollup import ROLLUP_COLUMNS
from tallyhour.queries import sql_parts as sql
from tallyhour.queries.extract import Extract
from tallyhour.schemas import (
    BIGINT,
    PARTITIONED_EVENT_SCHEMA,
    STAGED_ROLLUP_SCHEMA,
    columns,
)
from tallyhour.sources.tables import FLAT, align_to_schema
from tallyhour.streaming import jobs


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing lines into the lake exactly once, and return the ingested events without their payloads."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    landing = extract.landing

    def join_file_metadata(batch: DataFrame) -> DataFrame:
        return replace(landing, raw_lines=batch).lines()

    jobs.start_ingest(
        deployment, extract.stream("raw_lines"), join_file_metadata
    ).awaitTermination()
    return align_to_schema(
        deployment.lake.read(),
        columns(columns(file_id=BIGINT), PARTITIONED_EVENT_SCHEMA),
    ).drop("raw")


STREAM_INGEST_EVENTS_SQL = f"""
WITH {sql.LANDING_CTE}
SELECT file_id, a_unique_identifier, another_id, event_type, {sql.to_timestamptz("occurred")} AS occurred_at, source,
    {sql.date_text("occurred")} AS occurred_at_date_utc, {sql.hour_text("occurred")} AS occurred_at_hour_utc,
    event_origin
FROM good"""


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the rollup table from the event stream, including all late events, and return it."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    jobs.start_rollup(
        deployment, extract.stream("activity_events", without=["raw"])
    ).awaitTermination()
    return align_to_schema(deployment.rollups.read(), STAGED_ROLLUP_SCHEMA).select(
        *ROLLUP_COLUMNS
    )


STREAM_HOURLY_ROLLUP_SQL = f"WITH {sql.LAKE_CTE} {sql.build_rollup_query('lake')}"


def stream_load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged rollup file once as it is discovered, and report load totals by partition."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial(rollup_layout=FLAT)
    deployment.load_history.overwrite(extract["load_history"])
    jobs.start_load(
        deployment, extract.stage, extract.stream("staged_files")
    ).awaitTermination()
    return jobs.get_load_totals_by_partition(deployment)


STREAM_LOAD_STAGE_SQL = f"""
WITH {sql.ROLLUP_STAGE_CTE}
SELECT {sql.cell("occurred_at_hour_utc")} AS occurred_at_hour_utc, {sql.cell("event_origin")} AS event_origin,
    count(DISTINCT stage_file_id) AS file_count, count(*) AS row_count,
    coalesce(sum(try_cast({sql.cell("event_count")} AS DECIMAL(38, 0))), 0)::DECIMAL(38, 0) AS event_count
FROM loaded GROUP BY ALL"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the stream, and return the table of unique events."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    jobs.start_dedup(deployment, extract.stream("activity_events")).awaitTermination()
    return jobs.unique_events(deployment).read().select(*jobs.EVENT_IDENTITY)


STREAM_DEDUP_EVENTS_SQL = "SELECT DISTINCT * EXCLUDE (received_at) FROM activity_events"


def stream_origin_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track stream freshness by origin and source: latest arrival time, latest event time and late event count."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    jobs.start_freshness(
        deployment, extract.stream("activity_events", without=["raw"])
    ).awaitTermination()
    return jobs.origin_status(deployment).read()


STREAM_ORIGIN_FRESHNESS_SQL = f"""
WITH {sql.LAKE_CTE}
SELECT event_origin, source, count(*) AS event_count, max(received_at) AS last_received_at,
    max(occurred_at) FILTER (occurred <= received) AS newest_event_at,
    count(*) FILTER (received > hour + INTERVAL 75 MINUTE) AS late_events
FROM lake GROUP BY ALL"""
