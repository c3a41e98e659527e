"""Exact analytics queries over activity events."""

from pyspark.sql import DataFrame, SparkSession

from tallyhour.operators.linking import find_linked_groups
from tallyhour.queries import sql_parts as sql
from tallyhour.queries.extract import PERIOD, Extract
from tallyhour.reports import activity, payloads

_KNOWN = f"{sql.LAKE_CTE}, known AS (FROM lake WHERE a_unique_identifier IS NOT NULL AND occurred IS NOT NULL)"


def activity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct identifiers by day, origin and type, with all subtotals and a grand total."""
    return activity.compute_subtotals(Extract(spark, data_dir).events)


ACTIVITY_SUBTOTALS_SQL = f"""
WITH {sql.LAKE_CTE}, dated AS (SELECT *, {sql.date_text("day")} AS activity_date FROM lake WHERE occurred IS NOT NULL)
SELECT grouping(activity_date, event_origin, event_type)::INTEGER AS total_level, activity_date, event_origin,
    event_type, count(*) AS event_count, count(DISTINCT a_unique_identifier) AS identifiers
FROM dated GROUP BY CUBE (activity_date, event_origin, event_type) HAVING event_count > 0"""


def top_identifiers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active identifiers per day and origin, with their share of the traffic."""
    return activity.get_top_identifiers(Extract(spark, data_dir).events)


TOP_IDENTIFIERS_DAILY_SQL = f"""
WITH {_KNOWN},
counts AS (SELECT day, event_origin, a_unique_identifier, count(*) AS event_count FROM known GROUP BY ALL)
SELECT {sql.date_text("day")} AS activity_date, event_origin,
    (row_number() OVER (daily ORDER BY event_count DESC, a_unique_identifier))::INTEGER AS activity_rank,
    a_unique_identifier, event_count, event_count / sum(event_count) OVER daily AS event_share
FROM counts WINDOW daily AS (PARTITION BY day, event_origin) QUALIFY activity_rank <= 10"""


def rolling_active_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active identifier counts per origin."""
    extract = Extract(spark, data_dir)
    return activity.count_rolling_active(extract.events, extract.origins, PERIOD)


ROLLING_ACTIVE_IDENTIFIERS_SQL = f"""
WITH {_KNOWN}, {sql.GRID_CTE}, calendar AS (SELECT DISTINCT event_origin, hour::DATE AS today FROM grid),
active AS (SELECT DISTINCT event_origin, a_unique_identifier, day FROM known)
SELECT {sql.date_text("today")} AS activity_date, event_origin,
    count(DISTINCT a_unique_identifier) FILTER (day = today) AS active_1d,
    count(DISTINCT a_unique_identifier) FILTER (today - day BETWEEN 0 AND 6) AS active_7d,
    count(DISTINCT a_unique_identifier) FILTER (today - day BETWEEN 0 AND 27) AS active_28d
FROM calendar LEFT JOIN active USING (event_origin) GROUP BY ALL"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of identifiers grouped by their first active week."""
    return activity.compute_cohort_retention(Extract(spark, data_dir).events)


WEEKLY_RETENTION_SQL = f"""
WITH {_KNOWN},
weeks AS (SELECT a_unique_identifier, date_trunc('week', day)::DATE AS week FROM known WHERE day >= DATE '2024-01-01'),
members AS (
    SELECT a_unique_identifier, min(week) AS cohort, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY a_unique_identifier)
SELECT {sql.date_text("cohort")} AS cohort_week, ((week - cohort) // 7)::INTEGER AS week_offset,
    count(DISTINCT a_unique_identifier) AS active_identifiers, cohort_size,
    active_identifiers / cohort_size AS retention
FROM weeks JOIN members USING (a_unique_identifier) GROUP BY cohort, week, cohort_size"""


def identifier_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one summary row per identifier: first and last seen, activity and device counts, top event type."""
    extract = Extract(spark, data_dir)
    return extract.trial().publish(
        "identifier_activity", activity.summarize_identifiers(extract.events)
    )


IDENTIFIER_ACTIVITY_SUMMARY_SQL = f"""
WITH {_KNOWN},
rated AS (SELECT *, count(event_type) OVER (PARTITION BY a_unique_identifier, event_type) AS n FROM known)
SELECT a_unique_identifier, min(occurred_at) AS first_seen_at, max(occurred_at) AS last_seen_at,
    count(*) AS event_count, count(DISTINCT day) AS active_days, count(DISTINCT another_id) AS another_ids,
    count(DISTINCT event_origin) AS origins, first(event_type ORDER BY n DESC, event_type) AS top_event_type
FROM rated GROUP BY ALL"""


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per identifier and origin, starting a new session after more than 30 minutes of inactivity."""
    return activity.sessionize(Extract(spark, data_dir).events)


ACTIVITY_SESSIONS_SQL = f"""
WITH {_KNOWN}, gaps AS (
    SELECT *, occurred - lag(occurred) OVER (PARTITION BY a_unique_identifier, event_origin ORDER BY occurred) AS gap
    FROM known),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY a_unique_identifier, event_origin ORDER BY occurred) AS session_no
    FROM gaps)
SELECT a_unique_identifier, event_origin, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
    count(*) AS event_count, count(DISTINCT event_type) AS event_types
FROM numbered GROUP BY a_unique_identifier, event_origin, session_no"""


def payload_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payload response times by hour, origin and event type."""
    return payloads.roll_up_latency(Extract(spark, data_dir).events)


PAYLOAD_LATENCY_ROLLUP_SQL = f"""
WITH {sql.LAKE_CTE}, texts AS MATERIALIZED (SELECT *, ({sql.strict_json_object("raw")}) ->> 'ms' AS text FROM lake),
measured AS (SELECT *, {sql.when_matches("text", "[0-9]{1,9}", "text::BIGINT")} AS ms FROM texts)
SELECT {sql.hour_text("hour")} AS occurred_at_hour_utc, event_origin, event_type, count(*) AS event_count,
    count(ms) AS measured_events, sum(ms)::BIGINT AS total_ms, max(ms) AS max_ms, sum(ms) / count(ms) AS mean_ms
FROM measured WHERE hour IS NOT NULL GROUP BY ALL"""


def link_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of identifiers linked through shared devices."""
    return find_linked_groups(Extract(spark, data_dir).events)


LINK_IDENTIFIERS_SQL = """
WITH RECURSIVE uses AS (
    SELECT a_unique_identifier, another_id, count(*) AS events FROM activity_events
    WHERE a_unique_identifier IS NOT NULL GROUP BY ALL),
reached(a_unique_identifier, start) AS (
    SELECT a_unique_identifier, a_unique_identifier FROM uses
    UNION
    SELECT other.a_unique_identifier, start
    FROM reached JOIN uses AS own USING (a_unique_identifier) JOIN uses AS other ON other.another_id = own.another_id
    WHERE other.a_unique_identifier > start),
members AS (SELECT a_unique_identifier, min(start) AS group_id FROM reached GROUP BY ALL)
SELECT a_unique_identifier, group_id, count(*) OVER linked AS group_size,
    (sum(sum(events)) OVER linked)::BIGINT AS group_events
FROM members JOIN uses USING (a_unique_identifier) GROUP BY a_unique_identifier, group_id
WINDOW linked AS (PARTITION BY group_id)"""
