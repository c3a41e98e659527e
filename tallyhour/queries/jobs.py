"""Queries that run the ingest, rollup and load steps, individually and as end-to-end jobs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyhour.deployment import EVENTS_TABLE, ROLLUP_TABLE
from tallyhour.operators.feeds import map_user_feed
from tallyhour.operators.grid import with_cell_partition_columns, get_run_outcomes
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.lines import with_partition_columns
from tallyhour.operators.rollup import ROLLUP_COLUMNS, roll_up
from tallyhour.partitions import Hour
from tallyhour.plans.backfill import catch_up, refresh_stale, run_backfill, run_schedule
from tallyhour.plans.hourly import run_hour
from tallyhour.plans.ingest import ingest_files, ingest_landing
from tallyhour.plans.loading import load_stage
from tallyhour.plans.staging import stage_partition, stage_rollups
from tallyhour.queries import sql_parts as sql
from tallyhour.queries.extract import PERIOD, Extract
from tallyhour.queries.schedule import STALE_PARTITIONS_SQL
from tallyhour.reports.landing import find_recoverable_objects
from tallyhour.reports.warehouse import (
    count_rows_by_partition,
    join_partition_metrics,
    compute_table_totals,
)
from tallyhour.schemas import (
    HOUR,
    ORIGIN,
    PARTITIONED_EVENT_SCHEMA,
    STRING,
    WAREHOUSE_ROLLUP_SCHEMA,
    columns,
)
from tallyhour.sources.landing import Folder
from tallyhour.sources.stage import EVENT_FILE_PATTERN, ROLLUP_FILE_PATTERN
from tallyhour.sources.tables import BY_DAY, FLAT, align_to_schema

# Simulated scheduler trigger times: two while the extract's files are arriving, and one afterwards.
WAKES = tuple(
    datetime(2024, *time, 15, tzinfo=timezone.utc)
    for time in ((1, 31, 12), (2, 2, 12), (2, 5, 0))
)


def hourly_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lake events by UTC hour, both IDs, event type and origin, without writing any output."""
    return roll_up(Extract(spark, data_dir).events)


HOURLY_ACTIVITY_ROLLUP_SQL = f"WITH {sql.LAKE_CTE} {sql.build_rollup_query('lake')}"


def hourly_rollup_job(
    spark: SparkSession,
    data_dir: str,
    partition_key: str = "2024-02-01-00:00",
    origin: str = "prod-app",
) -> DataFrame:
    """Run the hourly job on gzipped JSON files for one partition key and origin, and return the loaded table."""
    deployment = Extract(spark, data_dir).trial_with_bucket(
        Folder(origin, Hour.before_key(partition_key).day).prefix
    )
    run_hour(deployment, partition_key, origin)
    return deployment.rollups.read().select(*ROLLUP_COLUMNS)


HOURLY_ROLLUP_JOB_SQL = f"""
WITH {sql.LANDING_CTE}, target AS (
    FROM accepted WHERE event_origin = 'prod-app' AND folder_day = '2024-01-31'
        AND date_trunc('hour', occurred) = TIMESTAMP '2024-01-31 23:00')
{sql.build_rollup_query("target", "DECIMAL(38, 0)")}"""


def run_hourly_schedule(
    spark: SparkSession, data_dir: str, wakes: tuple[datetime, ...] = WAKES
) -> DataFrame:
    """Trigger the schedule as files arrive, and report each partition's outcome, event counts and row count."""
    deployment = Extract(spark, data_dir).trial_with_bucket()
    for trigger_time in wakes:
        run_schedule(deployment, trigger_time)
    outcomes = with_cell_partition_columns(
        get_run_outcomes(deployment.run_log.read())
    ).select(HOUR, ORIGIN, "outcome")
    metrics = count_rows_by_partition(
        deployment.lake.read(), "lake_events"
    ), compute_table_totals(deployment.rollups.read())
    return join_partition_metrics(outcomes, *metrics)


_WAKE_TIMES = ", ".join(f"TIMESTAMP '{trigger_time:%F %T}'" for trigger_time in WAKES)

RUN_HOURLY_SCHEDULE_SQL = f"""
WITH {sql.LANDING_CTE},
due AS (
    SELECT hour, event_origin, {sql.date_text("hour")} AS folder_day, min(wake) AS wake
    FROM generate_series(TIMESTAMP '2024-01-01', greatest({_WAKE_TIMES}), INTERVAL 1 HOUR) AS all_hours(hour),
        unnest([{_WAKE_TIMES}]) AS wakes(wake), event_origins
    WHERE hour + INTERVAL 1 HOUR <= wake GROUP BY ALL),
seen AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (hour) FROM due) JOIN landing_files USING (event_origin, folder_day)
    LEFT JOIN lines USING (file_id) WHERE {sql.to_utc("last_modified")} <= wake),
decided AS (
    SELECT event_origin, folder_day, wake,
        if(bool_or(verdict NOT IN ('good', 'blank')), 'failed', 'loaded') AS outcome FROM seen GROUP BY ALL),
taken AS (
    SELECT *, max(wake) OVER (PARTITION BY event_origin, folder_day) AS last_wake, date_trunc('hour', occurred) AS hour
    FROM seen JOIN decided USING (event_origin, folder_day, wake) WHERE outcome = 'loaded'),
counted AS (FROM taken SEMI JOIN due USING (hour, event_origin, folder_day, wake) WHERE verdict = 'good'),
parts AS (
    SELECT {sql.hour_text("hour")} AS occurred_at_hour_utc, event_origin, coalesce(outcome, 'skipped') AS outcome
    FROM due LEFT JOIN decided USING (event_origin, folder_day, wake)
    UNION ALL BY NAME
    SELECT {sql.hour_text("hour")} AS occurred_at_hour_utc, event_origin, 1 AS in_lake
    FROM taken WHERE verdict = 'good' AND wake = last_wake
    UNION ALL BY NAME ({sql.build_rollup_query("counted")}))
SELECT occurred_at_hour_utc, event_origin, max(outcome) AS outcome, count(in_lake) AS lake_events,
    count(event_count) AS table_rows, coalesce(sum(event_count), 0)::DECIMAL(38, 0) AS table_events
FROM parts GROUP BY ALL"""


def rollup_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all hours and origins from gzipped JSON files, and return the loaded table."""
    deployment = Extract(spark, data_dir).trial_with_bucket()
    run_backfill(deployment)
    return deployment.rollups.read().select(*ROLLUP_COLUMNS)


ROLLUP_BACKFILL_JOB_SQL = f"""
WITH {sql.LANDING_CTE},
filed AS (FROM accepted WHERE folder_day = {sql.date_text("occurred")} AND folder_day >= '2024-01-01')
{sql.build_rollup_query("filed", "DECIMAL(38, 0)")}"""


def catch_up_unfinished_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up, stage and load partitions with no successful load in the run log into an empty table."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial(origins=extract.origin_names())
    deployment.run_log.append(extract["run_steps"])
    catch_up(deployment, PERIOD, extract.events)
    return deployment.rollups.read().select(*ROLLUP_COLUMNS)


CATCH_UP_UNFINISHED_PARTITIONS_SQL = f"""
WITH {sql.LAKE_CTE}, {sql.UNFINISHED_CTE}, behind AS (FROM lake SEMI JOIN unfinished USING (hour, event_origin))
{sql.build_rollup_query("behind", "DECIMAL(38, 0)")}"""


def refresh_stale_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess partitions that received events after their last run, and load them into an empty table."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial(rollup_layout=BY_DAY)
    deployment.run_log.append(extract["run_steps"])
    refresh_stale(deployment, extract.events)
    return deployment.rollups.read().select(*ROLLUP_COLUMNS)


REFRESH_STALE_PARTITIONS_SQL = f"""
WITH {sql.LAKE_CTE}, stale AS (SELECT target_hour::TIMESTAMP AS hour, event_origin FROM ({STALE_PARTITIONS_SQL})),
outdated AS (FROM lake SEMI JOIN stale USING (hour, event_origin))
{sql.build_rollup_query("outdated", "DECIMAL(38, 0)")}"""


def ingest_partitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing folders with no invalid lines into a partitioned lake, and return the ingested events."""
    deployment = Extract(spark, data_dir).trial_with_bucket()
    ingest_landing(deployment)
    return align_to_schema(deployment.lake.read(), PARTITIONED_EVENT_SCHEMA)


INGEST_PARTITIONED_EVENTS_SQL = f"""
WITH {sql.LANDING_CTE}
SELECT a_unique_identifier, another_id, event_type, {sql.to_timestamptz("occurred")} AS occurred_at, source, raw,
    {sql.date_text("occurred")} AS occurred_at_date_utc, {sql.hour_text("occurred")} AS occurred_at_hour_utc,
    event_origin
FROM accepted"""


def ingest_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest late-arriving or misplaced objects in one batch per origin, and return the ingested events."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial(origins=extract.origin_names())
    objects = extract["raw_files"]
    recoverable_objects = find_recoverable_objects(objects, deployment.origins)
    keys = extract.restore(
        deployment, objects.join(recoverable_objects, "object_key", "left_semi")
    )
    stored_keys = dict(keys.collect())
    manifest = recoverable_objects.collect()
    for origin in deployment.origins:
        ingest_files(
            deployment,
            [stored_keys[row.object_key] for row in manifest if row[ORIGIN] == origin],
            origin,
        )

    events = join_dimension(
        deployment.lake.read().withColumnRenamed("object_key", "stored_key"),
        keys,
        ["stored_key"],
    )
    return align_to_schema(
        events, columns(columns(object_key=STRING), PARTITIONED_EVENT_SCHEMA)
    ).drop("raw")


INGEST_LISTED_FILES_SQL = f"""
WITH {sql.LANDING_FILES_CTE}, {sql.LINES_CTE},
in_time AS (
    FROM landing_files
    WHERE {sql.to_utc("last_modified")} <= try_cast(folder_day AS DATE) + INTERVAL '24 hours 15 minutes'),
listed AS (
    FROM (FROM raw_files ANTI JOIN in_time USING (file_id)) JOIN lines USING (file_id) JOIN event_origins
        ON contains({sql.ascii_lower("object_key")}, '/' || {sql.ascii_lower("event_origin")} || '/'))
SELECT object_key, a_unique_identifier, another_id, event_type, {sql.to_timestamptz("occurred")} AS occurred_at, source,
    {sql.date_text("occurred")} AS occurred_at_date_utc, {sql.hour_text("occurred")} AS occurred_at_hour_utc,
    event_origin
FROM listed ANTI JOIN (FROM listed WHERE verdict NOT IN ('good', 'blank')) USING (event_origin)
WHERE verdict = 'good'"""


def stage_hourly_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all lake events, write the results to the stage by hour and origin, and return the staged rows."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    stage_rollups(deployment, extract.events)
    return deployment.staged_rollups.read().select(*ROLLUP_COLUMNS)


STAGE_HOURLY_ROLLUPS_SQL = HOURLY_ACTIVITY_ROLLUP_SQL


def rollup_one_partition(
    spark: SparkSession,
    data_dir: str,
    target_date: str = "2024-01-10",
    target_hour: str = "2024-01-10 10:00:00",
    origin: str = "prod-app",
) -> DataFrame:
    """Write all events to a partitioned lake, stage one partition's rollup as a single file, and return its rows."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    deployment.lake.overwrite(with_partition_columns(extract.events))
    return stage_partition(
        deployment, target_date, target_hour, origin, one_file=True
    ).select(*ROLLUP_COLUMNS)


ROLLUP_ONE_PARTITION_SQL = f"""
WITH {sql.LAKE_CTE}, target AS (FROM lake WHERE hour = TIMESTAMP '2024-01-10 10:00' AND event_origin = 'prod-app')
{sql.build_rollup_query("target")}"""


def rollup_mapped_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the user feed from its source schema to the event schema and roll it up."""
    return roll_up(map_user_feed(Extract(spark, data_dir)["events"]))


ROLLUP_MAPPED_FEED_SQL = f"""
WITH feed AS MATERIALIZED (SELECT *, ({sql.strict_json_object("props")}) ->> 'k' AS k FROM events),
mapped AS (
    SELECT nullif(user_id & 7, 0) AS a_unique_identifier,
        {sql.when_matches("k", "-?[0-9]+", "try_cast(k AS INTEGER) & 1")} AS another_id,
        event_type, ts AS occurred,
        CASE user_id & 3 WHEN 0 THEN 'prod-app' WHEN 1 THEN 'something-else' WHEN 2 THEN 'a-third-place'
            ELSE 'why-not-a-fourth' END AS event_origin
    FROM feed)
{sql.build_rollup_query("mapped")}"""


def load_staged_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, valid staged rollup files to an empty table, matching columns by name."""
    return _load_extract_stage(
        Extract(spark, data_dir), ROLLUP_FILE_PATTERN, ROLLUP_TABLE
    )


def _select_cells_sql(names: list[str]) -> str:
    return ", ".join(f"{sql.cell(name)} AS {name}" for name in names)


LOAD_STAGED_ROLLUPS_SQL = f"""
WITH {sql.ROLLUP_STAGE_CTE}
SELECT * REPLACE (try_cast(event_count AS DECIMAL(38, 0)) AS event_count)
FROM (SELECT {_select_cells_sql(WAREHOUSE_ROLLUP_SCHEMA.names)} FROM loaded)"""


def stage_and_load_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the lake's rollup as Parquet files, then append them to an empty table with full load validation."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial(rollup_layout=FLAT)
    stage_rollups(deployment, extract.events)
    return (
        load_stage(deployment, deployment.stage, ROLLUP_FILE_PATTERN, ROLLUP_TABLE)
        .read()
        .select(*ROLLUP_COLUMNS)
    )


STAGE_AND_LOAD_ROLLUPS_SQL = (
    f"WITH {sql.LAKE_CTE} {sql.build_rollup_query('lake', 'DECIMAL(38, 0)')}"
)


def load_events_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, valid staged event files to an empty `events_raw` table, matching columns by name."""
    return _load_extract_stage(
        Extract(spark, data_dir), EVENT_FILE_PATTERN, EVENTS_TABLE
    )


_EVENT_CONVERSIONS = {
    "a_unique_identifier": sql.to_id,
    "another_id": sql.to_id,
    "occurred_at": sql.to_utc_time,
}
_BAD_EVENT = " OR ".join(
    f"{sql.cell(name)} IS NOT NULL AND {convert(sql.cell(name))} IS NULL"
    for name, convert in _EVENT_CONVERSIONS.items()
)

LOAD_EVENTS_RAW_SQL = f"""
WITH {sql.build_stage_validation_cte(EVENT_FILE_PATTERN, EVENTS_TABLE, _BAD_EVENT)}
SELECT * REPLACE ({sql.to_id("a_unique_identifier")} AS a_unique_identifier, {sql.to_id("another_id")} AS another_id,
    {sql.to_timestamptz(sql.to_utc_time("occurred_at"))} AS occurred_at)
FROM (SELECT {_select_cells_sql(PARTITIONED_EVENT_SCHEMA.names)} FROM loaded)"""


def _load_extract_stage(extract: Extract, pattern: str, table_name: str) -> DataFrame:
    deployment = extract.trial(rollup_layout=FLAT)
    deployment.load_history.overwrite(extract["load_history"])
    return load_stage(deployment, extract.stage, pattern, table_name).read()
