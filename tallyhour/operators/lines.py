"""Parse JSON lines into typed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhour.execution import with_columns_evaluated_once
from tallyhour.functions.json_objects import (
    get_field_text,
    is_valid_object,
    parse_fields,
    unescape_surrogate_pairs,
)
from tallyhour.functions.text import is_full_match, parse_id
from tallyhour.functions.times import (
    format_date,
    day_number,
    to_hour_number,
    format_hour,
    parse_event_time,
)
from tallyhour.schemas import DATE, EVENT_SCHEMA, HOUR, IDENTIFIER

GOOD = "good"
BLANK = "blank"
MALFORMED = "malformed"

# Fields that can fail type conversion. The first failure in this order is reported.
_FIELD_PARSERS = (
    (IDENTIFIER, parse_id, "bad_identifier"),
    ("another_id", parse_id, "bad_another_id"),
    ("occurred_at", parse_event_time, "bad_time"),
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line_text` into the six typed event fields and add a validation `verdict`.

    The verdict is `good`, `blank`, `malformed` (not exactly one strict JSON object) or the error code
    of the first field that fails conversion. Missing and null fields become null, and unknown fields
    are ignored. Field values are only meaningful for `good` lines.
    """
    fields = F.col("_fields")
    parsed = lines.withColumn(
        "_fields", parse_fields(F.col("line_text"), EVENT_SCHEMA.names)
    )
    extracted = parsed.withColumns(
        {f"_{name}_text": get_field_text(fields, name) for name in EVENT_SCHEMA.names}
    )
    values = {name: F.col(f"_{name}_text") for name in EVENT_SCHEMA.names}
    typed = extracted.withColumns(
        {f"_{name}": parser(values[name]) for name, parser, _ in _FIELD_PARSERS}
    )

    is_blank = is_full_match(F.col("line_text"), r"[ \t\r]*")
    verdict = F.when(
        ~is_valid_object(fields), F.when(is_blank, BLANK).otherwise(MALFORMED)
    )
    for name, _, reason in _FIELD_PARSERS:
        converted = F.col(f"_{name}")
        verdict = verdict.when(values[name].isNotNull() & converted.isNull(), reason)
        values[name] = converted
    validated = with_columns_evaluated_once(
        typed, **values, verdict=verdict.otherwise(GOOD)
    )
    return validated.select(*lines.columns, *values, "verdict")


def is_good() -> Column:
    return F.col("verdict") == GOOD


def is_bad() -> Column:
    return ~F.col("verdict").isin(GOOD, BLANK)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid, non-blank lines, with `verdict` renamed to `reason`."""
    return (
        parsed.filter(is_bad())
        .withColumnRenamed("verdict", "reason")
        .drop(*EVENT_SCHEMA.names)
    )


def extract_good_events(parsed: DataFrame) -> DataFrame:
    """Return the events from valid lines, ready to write to the lake."""
    return to_events(parsed.filter(is_good()))


def to_events(parsed: DataFrame) -> DataFrame:
    """Map parsed landing lines to the lake's columns, using the file's arrival time as `received_at`."""
    events = with_partition_columns(
        parsed.withColumn("raw", unescape_surrogate_pairs(F.col("raw")))
    )
    return events.withColumnRenamed("last_modified", "received_at")


def with_partition_columns(events: DataFrame) -> DataFrame:
    """Add the UTC date and hour of `occurred_at` as strings. Both are null if `occurred_at` is null."""
    return events.withColumns(
        {
            DATE: format_date(day_number("occurred_at")),
            HOUR: format_hour(to_hour_number("occurred_at")),
        }
    )
