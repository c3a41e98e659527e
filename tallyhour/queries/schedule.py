"""Scheduling queries for due, missing, unfinished and stale partitions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhour.plans.run_history import purge_canceled
from tallyhour.queries import sql_parts as sql
from tallyhour.queries.extract import PERIOD, Extract
from tallyhour.reports import schedule
from tallyhour.schemas import RUN_STEP_SCHEMA

_TARGET_HOUR = f"{sql.hour_text('hour')} AS target_hour"


def _partition_key_sql(hour: str) -> str:
    return f"strftime({hour} + INTERVAL 1 HOUR, '%Y-%m-%d-%H:%M')"


def partition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every due partition key and origin with its target date, target hour and landing prefix."""
    return schedule.get_due_partitions(Extract(spark, data_dir).origins, PERIOD)


PARTITION_GRID_SQL = f"""
WITH {sql.GRID_CTE}
SELECT {_partition_key_sql("hour")} AS partition_key, event_origin, {sql.date_text("hour")} AS target_date, {_TARGET_HOUR},
    'some-partition/' || event_origin || '/' || target_date || '/' AS input_prefix
FROM grid"""


def resolve_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the partition keys in the run log, and resolve each to the preceding complete hour."""
    return schedule.resolve_run_keys(Extract(spark, data_dir)["run_steps"])


RESOLVE_PARTITION_KEYS_SQL = f"""
WITH {sql.STEPS_CTE}
SELECT partition_key, hour IS NOT NULL AS is_valid, {sql.date_text("hour")} AS target_date, {_TARGET_HOUR},
    count(DISTINCT run_id) AS run_count
FROM steps GROUP BY ALL"""


def missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find due partitions with no lake events, grouping each origin's consecutive missing hours into outages."""
    extract = Extract(spark, data_dir)
    return schedule.find_outages(extract.events, extract.origins, PERIOD)


MISSING_PARTITIONS_SQL = f"""
WITH {sql.LAKE_CTE}, {sql.GRID_CTE}, missing AS (
    SELECT *, lag(hour) OVER (PARTITION BY event_origin ORDER BY hour) IS DISTINCT FROM hour - INTERVAL 1 HOUR AS opens
    FROM grid ANTI JOIN lake USING (hour, event_origin)),
started AS (SELECT *, max(hour) FILTER (opens) OVER (PARTITION BY event_origin ORDER BY hour) AS since FROM missing)
SELECT {_TARGET_HOUR}, event_origin, {sql.hour_text("since")} AS outage_start,
    count(*) OVER (PARTITION BY event_origin, since) AS outage_hours
FROM started"""


def partition_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the run status of each due partition and the step to resume from."""
    extract = Extract(spark, data_dir)
    return schedule.get_run_status(extract["run_steps"], extract.origins, PERIOD)


PARTITION_RUN_STATUS_SQL = f"""
WITH {sql.GRID_CTE}, {sql.STEPS_CTE}
SELECT {_TARGET_HOUR}, event_origin, count(DISTINCT run_id) AS run_count,
    last(status ORDER BY started_at, run_id, step_name) AS last_status,
    coalesce(['rollup', 'load', 'done'][
        max(list_position(['ingest', 'rollup', 'load'], step_name)) FILTER (status = 'SUCCESS')], 'ingest') AS next_step
FROM grid LEFT JOIN steps USING (hour, event_origin) GROUP BY ALL"""


def backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each origin's unfinished partitions into backfill batches of up to 12, with an event count per batch."""
    extract = Extract(spark, data_dir)
    return schedule.plan_backfill(
        extract["run_steps"], extract.events, extract.origins, PERIOD
    )


BACKFILL_BATCHES_SQL = f"""
WITH {sql.LAKE_CTE}, {sql.UNFINISHED_CTE},
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY event_origin ORDER BY hour) - 1) // 12 AS batch_no FROM unfinished)
SELECT event_origin, batch_no, {_partition_key_sql("min(hour)")} AS first_key, {_partition_key_sql("max(hour)")} AS last_key,
    count(DISTINCT hour) AS partition_count, count(occurred) AS event_count
FROM batched LEFT JOIN lake USING (hour, event_origin) GROUP BY ALL"""


def stale_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions that need reprocessing because events arrived after their last successful run started."""
    extract = Extract(spark, data_dir)
    return schedule.find_stale_partitions(extract.events, extract["run_steps"]).drop(
        "hour"
    )


STALE_PARTITIONS_SQL = f"""
WITH {sql.LAKE_CTE}, {sql.STEPS_CTE},
runs AS (SELECT run_id, min(started_at) AS begun_at FROM steps WHERE hour IS NOT NULL GROUP BY ALL),
loaded AS (
    SELECT hour, event_origin, max(begun_at) AS last_run_at
    FROM steps JOIN runs USING (run_id) WHERE step_name = 'load' AND status = 'SUCCESS' GROUP BY ALL)
SELECT {_TARGET_HOUR}, event_origin, last_run_at, count(*) FILTER (received_at > last_run_at) AS missed_events,
    count(*) AS total_events, max(received_at) AS last_received_at
FROM loaded JOIN lake USING (hour, event_origin) GROUP BY ALL HAVING missed_events > 0"""


def run_step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, failures, empty runs, file counts and durations by day, origin and step."""
    return schedule.compute_step_metrics(Extract(spark, data_dir)["run_steps"])


RUN_STEP_METRICS_SQL = f"""
SELECT {sql.date_text(sql.to_utc("started_at"))} AS run_date, data_origin, step_name, count(*) AS attempts,
    count(*) FILTER (status = 'SUCCESS') AS successes, count(*) FILTER (status = 'FAILURE') AS failures,
    count(*) FILTER (status = 'CANCELED') AS cancellations, count(*) FILTER (total_target_files = 0) AS empty_runs,
    sum(total_target_files)::BIGINT AS total_files,
    sum(query_duration_seconds) FILTER (NOT isnan(query_duration_seconds)) AS total_seconds,
    max(query_duration_seconds) FILTER (NOT isnan(query_duration_seconds)) AS max_seconds
FROM run_steps GROUP BY ALL"""


def purge_canceled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete canceled runs with no successful load from the run log, and return the remaining rows."""
    extract = Extract(spark, data_dir)
    run_log = extract.trial().run_log
    run_log.append(extract["run_steps"])
    purge_canceled(run_log, dry_run=False)
    return run_log.read().select(*RUN_STEP_SCHEMA.names)


PURGE_CANCELED_RUNS_SQL = """
SELECT * FROM run_steps
WHERE run_id NOT IN (SELECT run_id FROM run_steps WHERE status = 'CANCELED')
    OR run_id IN (SELECT run_id FROM run_steps WHERE step_name = 'load' AND status = 'SUCCESS')"""


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partitions whose event count is an outlier for their origin and hour of day."""
    extract = Extract(spark, data_dir)
    return schedule.detect_volume_anomalies(extract.events, extract.origins, PERIOD)


HOURLY_VOLUME_ANOMALIES_SQL = f"""
WITH {sql.LAKE_CTE}, {sql.GRID_CTE},
counts AS (
    SELECT hour, event_origin, count(occurred) AS event_count
    FROM grid LEFT JOIN lake USING (hour, event_origin) GROUP BY ALL)
SELECT {_TARGET_HOUR}, event_origin, event_count, median(event_count::DOUBLE) OVER peers AS median_count,
    mad(event_count::DOUBLE) OVER peers AS median_deviation,
    CASE WHEN event_count > median_count THEN 'spike' ELSE 'drop' END AS direction
FROM counts WINDOW peers AS (PARTITION BY event_origin, hour(hour))
QUALIFY abs(event_count - median_count) > 5 * greatest(median_deviation, 1)"""
