"""Data quality queries for the lake and the warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhour.operators.rollup import roll_up
from tallyhour.queries import sql_parts as sql
from tallyhour.queries.extract import Extract
from tallyhour.reports import events, payloads, warehouse


def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that the rollup drops, groups under null keys or double-counts, by arrival date and origin."""
    return events.profile_quality(Extract(spark, data_dir).events)


EVENT_QUALITY_PROFILE_SQL = f"""
WITH {sql.LAKE_CTE}
SELECT {sql.date_text("received")} AS received_date, event_origin, count(*) AS row_count,
    count(*) - count(occurred) AS null_time, count(*) - count(a_unique_identifier) AS null_identifier,
    count(*) - count(another_id) AS null_another_id, count(*) - count(event_type) AS null_type,
    count(*) FILTER (occurred < TIMESTAMP '2024-01-01') AS before_grid,
    count(*) FILTER (occurred > received) AS from_future, count(*) - count(DISTINCT lake) AS repeated_rows
FROM lake GROUP BY ALL"""


def hour_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly completeness at several wait times to help tune the schedule delay and lookback window."""
    return events.compute_completeness(Extract(spark, data_dir).events)


HOUR_COMPLETENESS_SQL = f"""
WITH {sql.LAKE_CTE}
SELECT event_origin, wait_minutes, count(*) FILTER (received <= hour + to_minutes(60 + wait_minutes)) AS arrived_events,
    count(*) AS total_events, arrived_events / total_events AS complete_share
FROM (SELECT *, unnest([0, 15, 60, 360, 1440, 4320]) AS wait_minutes FROM lake WHERE occurred IS NOT NULL)
GROUP BY event_origin, wait_minutes"""


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields by event type, including their JSON types and first and last arrival times."""
    return payloads.profile_payload_keys(Extract(spark, data_dir).events)


PAYLOAD_KEY_PROFILE_SQL = f"""
WITH payloads AS MATERIALIZED (SELECT *, {sql.strict_json_object("raw")} AS document FROM activity_events)
SELECT event_type, field_name, json_type, count(*) AS event_count, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM (SELECT event_type, received_at, unnest({sql.json_fields("document")}, recursive := true) FROM payloads)
GROUP BY ALL"""


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate keys shared by multiple rows of the lake's rollup, where merging on the key would lose counts."""
    return warehouse.find_key_collisions(roll_up(Extract(spark, data_dir).events))


SURROGATE_KEY_COLLISIONS_SQL = f"""
WITH {sql.LAKE_CTE}
SELECT _surrogate_key, count(*) AS rollup_rows, sum(event_count)::BIGINT AS event_count,
    count(DISTINCT [another_id]) AS another_ids
FROM ({sql.build_rollup_query("lake")}) GROUP BY ALL HAVING rollup_rows > 1"""


def warehouse_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rollup table for invalid hours, dates, counts and keys, and for duplicates at its grain, by origin."""
    return warehouse.count_invalid_rows(Extract(spark, data_dir)["warehouse_rollups"])


_REAL_HOUR = sql.when_matches_date(
    "occurred_at_hour_utc",
    " ([01][0-9]|2[0-3]):00:00",
    "try_cast(occurred_at_hour_utc AS TIMESTAMP)",
)

WAREHOUSE_ROW_CHECKS_SQL = f"""
SELECT event_origin, count(*) AS row_count, count(*) - count({_REAL_HOUR}) AS bad_hour,
    count(*) FILTER ((occurred_at_date_utc = left(occurred_at_hour_utc, 10)) IS NOT TRUE) AS bad_date,
    count(*) FILTER (event_count IS NULL OR event_count < 1) AS bad_count,
    count(*) FILTER (_surrogate_key IS DISTINCT FROM {sql.SURROGATE_KEY}) AS bad_key,
    count(*) - count(DISTINCT [{sql.GRAIN}]) AS surplus_rows
FROM warehouse_rollups GROUP BY event_origin"""


def reconcile_warehouse_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile warehouse totals with lake event counts by hour and origin."""
    extract = Extract(spark, data_dir)
    return warehouse.reconcile(extract.events, extract["warehouse_rollups"])


RECONCILE_WAREHOUSE_TO_LAKE_SQL = f"""
WITH {sql.LAKE_CTE},
counted AS (
    SELECT {sql.hour_text("hour")} AS occurred_at_hour_utc, event_origin, count(*) AS in_lake
    FROM lake WHERE hour IS NOT NULL GROUP BY ALL),
loaded AS (
    SELECT occurred_at_hour_utc, event_origin, sum(coalesce(event_count, 0)) AS in_warehouse
    FROM warehouse_rollups GROUP BY ALL)
SELECT occurred_at_hour_utc, event_origin, coalesce(in_lake, 0) AS lake_events,
    coalesce(in_warehouse, 0)::DECIMAL(38, 0) AS warehouse_events,
    (warehouse_events - lake_events)::DECIMAL(38, 0) AS difference,
    CASE WHEN in_warehouse IS NULL THEN 'lake_only' WHEN in_lake IS NULL THEN 'warehouse_only'
        WHEN difference = 0 THEN 'match' WHEN difference > 0 THEN 'over' ELSE 'under' END AS verdict
FROM counted FULL JOIN loaded USING (occurred_at_hour_utc, event_origin)"""


def load_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between consecutive loads of a partition: added rows, removed rows and changed counts."""
    return warehouse.find_restatements(Extract(spark, data_dir)["warehouse_rollups"])


LOAD_RESTATEMENTS_SQL = """
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY occurred_at_hour_utc, event_origin ORDER BY _pipeline_received_at) AS n
    FROM (SELECT DISTINCT * FROM warehouse_rollups)
    WHERE occurred_at_hour_utc IS NOT NULL AND event_origin IS NOT NULL AND _pipeline_received_at IS NOT NULL),
reloads AS (
    SELECT DISTINCT occurred_at_hour_utc, event_origin, _pipeline_received_at AS load_stamp, n AS reload
    FROM numbered WHERE n > 1),
compared AS (
    SELECT occurred_at_hour_utc, event_origin, load_stamp, a_unique_identifier, another_id, event_type,
        sum(coalesce(event_count, 0)) FILTER (n < reload) AS old_count,
        sum(coalesce(event_count, 0)) FILTER (n = reload) AS new_count
    FROM reloads JOIN numbered USING (occurred_at_hour_utc, event_origin) WHERE n IN (reload - 1, reload) GROUP BY ALL)
SELECT *,
    CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM compared WHERE old_count IS DISTINCT FROM new_count"""
