"""Shared DuckDB SQL fragments used to build the queries' SQL equivalents."""

ROLLUP_COLUMNS = """occurred_at_date_utc, occurred_at_hour_utc, a_unique_identifier, another_id, event_type,
    event_count, event_origin, _surrogate_key"""

GRAIN = "occurred_at_date_utc, occurred_at_hour_utc, a_unique_identifier, another_id, event_type, event_origin"

SURROGATE_KEY = """concat_ws(
    '|', event_origin, event_type, occurred_at_date_utc, occurred_at_hour_utc, a_unique_identifier)"""

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
TIME_PATTERN = rf"{CLOCK_PATTERN}:[0-5]\d(\.\d{{1,6}})?"


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timezone-aware timestamp to a UTC timestamp without time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def to_timestamptz(utc_timestamp: str) -> str:
    return f"make_timestamptz(epoch_us({utc_timestamp}))"


def date_text(utc_timestamp: str) -> str:
    return f"strftime({utc_timestamp}, '%Y-%m-%d')"


def hour_text(utc_timestamp: str) -> str:
    return f"strftime({utc_timestamp}, '%Y-%m-%d %H:00:00')"


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def when_matches(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def when_matches_date(text: str, pattern: str, value: str) -> str:
    """Like `when_matches`, but match a date followed by `pattern`. Year 0000 is rejected as invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{DATE_PATTERN}{pattern}') AND {text} >= '0001' THEN {value} END"


def strict_json_object(text: str) -> str:
    """Build SQL that returns `text` if it is a single strictly valid JSON object, and NULL otherwise.

    The extra checks are needed because DuckDB's parser also accepts NaN and trailing commas.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {text} END"""


def json_fields(document: str) -> str:
    """Build SQL that lists the `field_name` and `json_type` of each distinct top-level field in a JSON object."""
    json_pointer = "'/' || replace(replace(name, '~', '~0'), '/', '~1')"
    return f"""[{{'field_name': name, 'json_type': CASE json_type({document}, {json_pointer})
        WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END}}
        FOR name IN list_distinct(json_keys({document}))]"""


def to_id(text: str) -> str:
    rounded = f"try_cast(round_even(try_cast({text} AS DOUBLE), 0) AS INTEGER)"
    numeric_id = when_matches(text, r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", rounded)
    return f"CASE {text} WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE {numeric_id} END"


def to_utc_time(text: str) -> str:
    local_timestamp = (
        rf"try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    offset = rf"regexp_extract({text}, '[+-]\d\d:\d\d$')"
    offset_minutes = f"try_cast({offset}[1:3] AS INTEGER) * 60 + try_cast({offset}[1] || {offset}[5:6] AS INTEGER)"
    pattern = f"([T ]{TIME_PATTERN}(Z|[+-]{CLOCK_PATTERN})?)?"
    return when_matches_date(
        text, pattern, f"{local_timestamp} - to_minutes(coalesce({offset_minutes}, 0))"
    )


def build_rollup_query(
    relation: str, count_type: str = "BIGINT", extra: str = ""
) -> str:
    """Build the rollup query for a relation with a UTC `occurred` timestamp, appending any `extra` aggregates."""
    return f"""
SELECT {ROLLUP_COLUMNS}, * EXCLUDE ({ROLLUP_COLUMNS}) FROM (
    SELECT *, {SURROGATE_KEY} AS _surrogate_key FROM (
        SELECT {date_text("occurred")} AS occurred_at_date_utc, {hour_text("occurred")} AS occurred_at_hour_utc,
            a_unique_identifier::VARCHAR AS a_unique_identifier, another_id::VARCHAR AS another_id,
            event_type, count(*)::{count_type} AS event_count, event_origin {extra}
        FROM {relation} WHERE occurred IS NOT NULL GROUP BY ALL))"""


LAKE_CTE = f"""lake AS (
    SELECT *, {to_utc("occurred_at")} AS occurred, {to_utc("received_at")} AS received,
        date_trunc('hour', occurred) AS hour, occurred::DATE AS day
    FROM activity_events)"""

GRID_CTE = """grid AS (
    SELECT event_origin,
        unnest(generate_series(TIMESTAMP '2024-01-01 00:00', TIMESTAMP '2024-01-30 23:00', INTERVAL 1 HOUR)) AS hour
    FROM event_origins)"""

_KEY_HOUR = "date_trunc('hour', try_strptime(partition_key, '%Y-%m-%d-%H:%M')) - INTERVAL 1 HOUR"

STEPS_CTE = f"""steps AS (
    SELECT *, data_origin AS event_origin, {when_matches_date("partition_key", f"-{CLOCK_PATTERN}", _KEY_HOUR)} AS hour
    FROM run_steps)"""

UNFINISHED_CTE = f"""{GRID_CTE}, {STEPS_CTE}, unfinished AS (
    SELECT * FROM grid
    ANTI JOIN (FROM steps WHERE step_name = 'load' AND status = 'SUCCESS') USING (hour, event_origin))"""

_FOLDER_PATTERN = f"^some-partition/([^/]+)/({DATE_PATTERN})/"

LANDING_FILES_CTE = f"""objects AS (
    SELECT *, regexp_extract(object_key, '{_FOLDER_PATTERN}', 1) AS event_origin,
        regexp_extract(object_key, '{_FOLDER_PATTERN}', 2) AS folder_day,
        try_cast(folder_day AS DATE) IS NOT NULL AND folder_day >= '0001' AS laid_out
    FROM raw_files),
landing_files AS (SELECT * FROM objects SEMI JOIN event_origins USING (event_origin) WHERE laid_out)"""

LINES_CTE = rf"""documents AS MATERIALIZED (SELECT *, {strict_json_object("line_text")} AS document FROM raw_lines),
texts AS MATERIALIZED (
    SELECT *, document ->> 'a_unique_identifier' AS id_text, document ->> 'another_id' AS device_text,
        document ->> 'occurred_at' AS time_text
    FROM documents),
lines AS MATERIALIZED (
    SELECT file_id, line_no, line_text, document,
        {to_id("id_text")} AS a_unique_identifier, {to_id("device_text")} AS another_id,
        document ->> 'event_type' AS event_type, {to_utc_time("time_text")} AS occurred,
        document ->> 'source' AS source, document ->> 'raw' AS raw,
        CASE WHEN regexp_full_match(line_text, '[ \t\r]*') THEN 'blank'
            WHEN document IS NULL THEN 'malformed'
            WHEN id_text IS NOT NULL AND a_unique_identifier IS NULL THEN 'bad_identifier'
            WHEN device_text IS NOT NULL AND another_id IS NULL THEN 'bad_another_id'
            WHEN time_text IS NOT NULL AND occurred IS NULL THEN 'bad_time'
            ELSE 'good' END AS verdict
    FROM texts)"""

LANDING_CTE = f"""{LANDING_FILES_CTE}, {LINES_CTE},
landing AS (SELECT * FROM lines JOIN landing_files USING (file_id)),
good AS (SELECT * FROM landing WHERE verdict = 'good'),
accepted AS (
    SELECT * FROM good
    ANTI JOIN (FROM landing WHERE verdict NOT IN ('good', 'blank')) USING (event_origin, folder_day))"""

LATEST_LOADS_CTE = """latest AS (
    SELECT DISTINCT * FROM warehouse_rollups
    QUALIFY rank() OVER (
        PARTITION BY occurred_at_hour_utc, event_origin ORDER BY _pipeline_received_at DESC NULLS LAST) = 1)"""

LOWERCASE_COLUMN_NAMES = f"[{ascii_lower('name')} FOR name IN column_names]"


def cell(column_name: str) -> str:
    return f"cells[list_position(names, '{column_name}')]"


def build_stage_validation_cte(
    pattern: str, table_name: str, invalid_row_predicate: str
) -> str:
    """Build the `checked` (validation outcome per staged file) and `loaded` (rows of loadable files) CTEs.

    A file is rejected if any of its rows matches `invalid_row_predicate`.
    """
    return f"""files AS (SELECT *, {LOWERCASE_COLUMN_NAMES} AS names FROM staged_files),
findings AS (
    SELECT stage_file_id, count(*) AS row_count, bool_or(len(cells) IS DISTINCT FROM len(names)) AS damaged,
        min(row_no) FILTER ({invalid_row_predicate}) AS bad_row
    FROM staged_rows JOIN files USING (stage_file_id) GROUP BY ALL),
checked AS (
    SELECT *, CASE WHEN NOT regexp_full_match(file_path, '{pattern}') THEN 'not_matched'
        WHEN EXISTS (FROM load_history h WHERE h.status = 'LOADED' AND h.target_table = '{table_name}'
            AND h.file_path = files.file_path AND h.checksum = files.checksum) THEN 'already_loaded'
        WHEN names IS NULL OR damaged THEN 'unreadable'
        WHEN bad_row IS NOT NULL THEN 'bad_value' ELSE 'loadable' END AS outcome
    FROM files LEFT JOIN findings USING (stage_file_id)),
loaded AS (SELECT * FROM staged_rows JOIN checked USING (stage_file_id) WHERE outcome = 'loadable')"""


ROLLUP_STAGE_CTE = build_stage_validation_cte(
    ".*aggregates/rollups/.*[.]parquet",
    "rollup_daily_activity",
    rf"NOT regexp_full_match({cell('event_count')}, '-?\d{{1,38}}')",
)
