"""Queries on incoming data in the landing bucket and the stage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhour.deployment import ROLLUP_TABLE
from tallyhour.partitions import FIRST_HOUR, HourRange
from tallyhour.queries import sql_parts as sql
from tallyhour.queries.extract import Extract
from tallyhour.reports import landing, stage
from tallyhour.schemas import EVENT_SCHEMA, WAREHOUSE_ROLLUP_SCHEMA
from tallyhour.sources.stage import ROLLUP_FILE_PATTERN


def ingest_run_report(
    spark: SparkSession, data_dir: str, last_day: date = date(2024, 2, 2)
) -> DataFrame:
    """Dry-run ingestion and report file counts and the expected outcome (ok, failed or skipped) per origin and day."""
    return landing.dry_run_ingest(
        Extract(spark, data_dir).landing, HourRange.of_days(FIRST_HOUR.day, last_day)
    )


INGEST_RUN_REPORT_SQL = f"""
WITH {sql.LANDING_CTE},
folders AS (
    SELECT event_origin, folder_day FROM landing_files
    UNION
    SELECT event_origin,
        {sql.date_text("unnest(generate_series(DATE '2024-01-01', DATE '2024-02-02', INTERVAL 1 DAY))")}
    FROM event_origins),
listed AS (SELECT event_origin, folder_day, count(*) AS files, sum(size_bytes) AS bytes FROM landing_files GROUP BY ALL)
SELECT event_origin, folder_day, coalesce(max(files), 0) AS total_target_files,
    coalesce(max(bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (verdict = 'good') AS good_lines, count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER (verdict NOT IN ('good', 'blank')) AS bad_lines,
    CASE WHEN total_target_files = 0 THEN 'skipped' WHEN bad_lines > 0 THEN 'failed' ELSE 'ok' END AS outcome
FROM folders LEFT JOIN listed USING (event_origin, folder_day) LEFT JOIN landing USING (event_origin, folder_day)
GROUP BY event_origin, folder_day"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table: every line that would fail ingestion, with its location and reason."""
    extract = Extract(spark, data_dir)
    quarantine = extract.trial().quarantine
    quarantine.overwrite(landing.find_invalid_lines(extract.landing))
    return quarantine.read()


QUARANTINE_BAD_LINES_SQL = f"""
WITH {sql.LINES_CTE}
SELECT file_id, line_no, object_key, verdict AS reason, line_text
FROM lines LEFT JOIN raw_files USING (file_id) WHERE verdict NOT IN ('good', 'blank')"""


def raw_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per origin and day: observed JSON fields and types, and missing declared fields."""
    return landing.detect_field_drift(Extract(spark, data_dir).landing)


RAW_FIELD_DRIFT_SQL = f"""
WITH {sql.LANDING_CTE}, fields AS (
    SELECT event_origin, folder_day, file_id, unnest({sql.json_fields("document")} || [
        {{'field_name': name, 'json_type': 'missing'}}
        FOR name IN {EVENT_SCHEMA.names} IF NOT list_contains(json_keys(document), name)], recursive := true)
    FROM landing WHERE document IS NOT NULL)
SELECT event_origin, folder_day, field_name, json_type, list_contains({EVENT_SCHEMA.names}, field_name) AS is_declared,
    count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM fields GROUP BY ALL"""


def misfiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered to the wrong day's folder, which the run for their event hour never reads."""
    return landing.find_misfiled_events(Extract(spark, data_dir).landing)


MISFILED_EVENTS_SQL = f"""
WITH {sql.LANDING_CTE}
SELECT event_origin, folder_day, {sql.hour_text("occurred")} AS occurred_at_hour_utc,
    (folder_day::DATE - occurred::DATE)::INTEGER AS days_off, count(*) AS event_count,
    count(DISTINCT file_id) AS file_count
FROM good WHERE folder_day <> {sql.date_text("occurred")} GROUP BY ALL"""


def files_never_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that scheduled runs miss: invalid path, unknown origin, too old or uploaded too late."""
    extract = Extract(spark, data_dir)
    return landing.find_unlisted_objects(extract["raw_files"], extract.origins)


FILES_NEVER_INGESTED_SQL = f"""
WITH {sql.LANDING_FILES_CTE}
SELECT file_id, object_key, size_bytes,
    CASE WHEN NOT laid_out THEN 'bad_layout'
        WHEN event_origin NOT IN (FROM event_origins) THEN 'unknown_origin'
        WHEN folder_day < '2024-01-01' THEN 'before_grid'
        WHEN {sql.to_utc("last_modified")} > try_cast(folder_day AS DATE) + INTERVAL '24 hours 15 minutes' THEN 'too_late'
    END AS reason
FROM objects WHERE reason IS NOT NULL"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate landing files redelivered under a new key, whose events would be double-counted."""
    return landing.find_duplicate_files(Extract(spark, data_dir).landing)


REDELIVERED_FILES_SQL = f"""
WITH {sql.LANDING_FILES_CTE},
contents AS (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM raw_lines GROUP BY ALL)
SELECT file_id,
    first_value(file_id) OVER (PARTITION BY event_origin, content ORDER BY last_modified, file_id) AS original_file_id,
    event_origin, len(content) AS line_count
FROM landing_files JOIN contents USING (file_id) QUALIFY file_id <> original_file_id"""


def staged_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a rollup load would accept each staged file, and the reason if not."""
    extract = Extract(spark, data_dir)
    return stage.get_file_outcomes(
        extract.stage,
        extract["load_history"],
        ROLLUP_FILE_PATTERN,
        ROLLUP_TABLE,
        WAREHOUSE_ROLLUP_SCHEMA,
    )


STAGED_FILE_OUTCOMES_SQL = f"""
WITH {sql.ROLLUP_STAGE_CTE}
SELECT stage_file_id, file_path, outcome, coalesce(row_count, 0) AS row_count,
    CASE WHEN outcome = 'bad_value' THEN bad_row END AS first_error_row
FROM checked"""


def staged_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that a load by column name would silently drop or null-fill, with affected file and row counts."""
    return stage.detect_column_drift(
        Extract(spark, data_dir).stage, ROLLUP_FILE_PATTERN, WAREHOUSE_ROLLUP_SCHEMA
    )


STAGED_COLUMN_DRIFT_SQL = f"""
WITH {sql.ROLLUP_STAGE_CTE}, named AS (
    SELECT names, row_count, unnest(list_distinct(names || {WAREHOUSE_ROLLUP_SCHEMA.names})) AS column_name
    FROM checked WHERE outcome <> 'not_matched' AND names IS NOT NULL),
counted AS (SELECT *, len([name FOR name IN names IF name = column_name]) AS times FROM named)
SELECT column_name,
    CASE WHEN NOT list_contains({WAREHOUSE_ROLLUP_SCHEMA.names}, column_name) THEN 'extra'
        WHEN times = 0 THEN 'missing' WHEN times > 1 THEN 'repeated' END AS drift,
    count(*) AS file_count, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM counted WHERE drift IS NOT NULL GROUP BY column_name, drift"""


def files_loaded_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged paths that were loaded into the same table more than once, causing duplicate rows."""
    return stage.find_duplicate_loads(Extract(spark, data_dir)["load_history"])


FILES_LOADED_TWICE_SQL = """
SELECT target_table, file_path, count(*) AS load_count, count(DISTINCT checksum) AS version_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    CASE version_count WHEN 1 THEN 'forced' WHEN load_count THEN 'rewritten' ELSE 'both' END AS cause
FROM load_history WHERE status = 'LOADED' GROUP BY target_table, file_path HAVING load_count > 1"""
