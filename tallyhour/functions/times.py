"""UTC calendar arithmetic and strict parsing of dates and timestamps.

Hours and days are represented as integers since the Unix epoch and formatted only at the end. Grouping
by an integer is cheaper than grouping by a formatted string, and is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhour.functions.text import is_full_match
from tallyhour.partitions import Hour, HourRange

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_OF_DAY = r"(?:[01]\d|2[0-3])"
_CLOCK = rf"{_HOUR_OF_DAY}:[0-5]\d"
_TIME = rf"{_CLOCK}:[0-5]\d(?:\.\d{{1,6}})?"


def to_hour_number(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / 3600)


def day_number(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / 86400)


def hour_to_day(hour: Column) -> Column:
    return F.floor(hour / 24)


def monday_of(day: Column) -> Column:
    """Return the epoch day of the Monday on or before `day`. Day 0 was a Thursday."""
    return day - F.pmod(day + 3, F.lit(7))


def first_of_month(day: Column) -> Column:
    return day - F.dayofmonth(F.date_from_unix_date(day.cast("int"))) + 1


def format_date(day: Column) -> Column:
    """Format an epoch day as `yyyy-MM-dd`."""
    return F.date_from_unix_date(day.cast("int")).cast("string")


def format_hour(hour: Column) -> Column:
    """Format an epoch hour as `yyyy-MM-dd HH:00:00`."""
    return F.concat(
        format_date(hour_to_day(hour)),
        F.lit(" "),
        _format_hour_of_day(hour),
        F.lit(":00:00"),
    )


def format_partition_key(hour: Column) -> Column:
    """The partition key, `yyyy-MM-dd-HH:00`, of the scheduled run for an hour number."""
    next_hour = hour + 1
    return F.concat(
        format_date(hour_to_day(next_hour)),
        F.lit("-"),
        _format_hour_of_day(next_hour),
        F.lit(":00"),
    )


def _format_hour_of_day(hour: Column) -> Column:
    return F.lpad(F.pmod(hour, F.lit(24)).cast("string"), 2, "0")


def hour_to_timestamp(hour: Hour) -> Column:
    return F.timestamp_seconds(F.lit(hour.number * 3600))


def occurred_within(hours: HourRange) -> Column:
    """Return whether `occurred_at` is within `hours`, using plain comparisons to allow Parquet predicate pushdown."""
    occurred_at = F.col("occurred_at")
    return (occurred_at >= hour_to_timestamp(hours.first)) & (
        occurred_at < hour_to_timestamp(hours.last + 1)
    )


def micros_after_hour_end() -> Column:
    """Return the microseconds from the end of an event's hour to `received_at`; negative if received within the hour."""
    return (
        F.unix_micros("received_at")
        - (to_hour_number("occurred_at") + 1) * 3_600_000_000
    )


def parse_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd` as a date; return null if invalid."""
    return F.when(is_full_match(text, _DATE), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss[.ffffff]` as a UTC timestamp; return null if invalid."""
    return F.when(is_full_match(text, f"{_DATE} {_TIME}"), _cast_to_utc_timestamp(text))


def is_valid_hour_string(text: Column) -> Column:
    """Return whether `text` is a valid `yyyy-MM-dd HH:00:00` timestamp; false for null."""
    return F.when(
        is_full_match(text, f"{_DATE} {_HOUR_OF_DAY}:00:00"),
        _cast_to_utc_timestamp(text),
    ).isNotNull()


def parse_event_time(text: Column) -> Column:
    """Parse a producer-supplied event time as a timestamp; return null if invalid.

    Accepts a valid date, alone or followed by `T` or a space, a time with up to six fractional
    digits, and optionally `Z` or an offset. Times without an offset are treated as UTC.
    """
    length = F.length(text)
    sign = F.substring(text, -6, 1)
    has_offset = (length > 19) & sign.isin("+", "-")
    local_time = (
        F.when(length == 10, F.concat(text, F.lit(" 00:00:00")))
        .when(has_offset, F.left(text, length - 6))
        .otherwise(F.replace(text, F.lit("Z")))
    )
    # Spark's parser only supports offsets up to 18 hours, so subtract the offset manually.
    offset_minutes = F.substring(text, -6, 3).try_cast("long") * 60
    offset_minutes += F.concat(sign, F.substring(text, -2, 2)).try_cast("long")
    micros = F.unix_micros(_cast_to_utc_timestamp(local_time)) - F.when(
        has_offset, offset_minutes * 60_000_000
    ).otherwise(0)
    timestamp = F.when(text.endswith("Z"), text.try_cast("timestamp_ltz")).otherwise(
        F.timestamp_micros(micros)
    )
    return F.when(
        is_full_match(text, f"{_DATE}(?:[T ]{_TIME}(?:Z|[+-]{_CLOCK})?)?"), timestamp
    )


def partition_key_to_previous_hour(key: Column) -> Column:
    """The number of the previous complete hour of a partition key; null unless it is a real `yyyy-MM-dd-HH:mm`."""
    day = F.unix_date(F.substring(key, 1, 10).try_cast("date")).cast("long")
    return F.when(
        is_full_match(key, f"{_DATE}-{_CLOCK}"),
        day * 24 + F.substring(key, 12, 2).try_cast("long") - 1,
    )


def _cast_to_utc_timestamp(local_time: Column) -> Column:
    return F.concat(local_time, F.lit("Z")).try_cast("timestamp_ltz")
