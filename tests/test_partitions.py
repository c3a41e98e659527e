"""Tests for partition keys and UTC calendar logic, in Python and as Spark column functions."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhour.functions import times
from tallyhour.partitions import Hour, HourRange
from tests.support import evaluate_column_function

TARGET_HOURS = {
    "2023-12-01-11:15": "2023-12-01 10:00:00",
    "2024-01-01-01:00": "2024-01-01 00:00:00",
    "2024-01-01-00:15": "2023-12-31 23:00:00",
    "2024-03-01-00:00": "2024-02-29 23:00:00",
    "1970-01-01-00:59": "1969-12-31 23:00:00",
}

INVALID_KEYS = [
    *[
        None,
        "",
        "2024-01-01",
        "2024-01-01 01:00",
        "2024-1-1-01:00",
        " 2024-01-01-01:00",
        "2024-01-01-01:00\n",
    ],
    *[
        "2023-02-29-01:00",
        "2024-01-01-24:00",
        "2024-01-01-01:60",
        "0000-01-01-01:00",
        "٢٠٢٤-01-01-01:00",
    ],
]


def test_partition_key_resolves_to_previous_complete_hour():
    assert {key: Hour.before_key(key).text for key in TARGET_HOURS} == TARGET_HOURS


@pytest.mark.parametrize("key", INVALID_KEYS)
def test_invalid_keys_are_rejected(key):
    with pytest.raises(ValueError, match="partition key"):
        Hour.before_key(key)


def test_hour_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        HourRange.of_keys("2024-01-02-00:00", "2024-01-01-00:00")


def test_spark_partition_key_parsing_matches_python(spark):
    keys = [*TARGET_HOURS, *INVALID_KEYS]
    hours = evaluate_column_function(
        spark,
        lambda key: times.format_hour(times.partition_key_to_previous_hour(key)),
        keys,
    )
    assert hours == [TARGET_HOURS.get(key) for key in keys]


def test_calendar_functions_match_python(spark):
    hour = times.to_hour_number(
        F.timestamp_micros(F.col("id") * 3_600_000_000 + 3_599_999_999)
    )
    day = times.hour_to_day(hour)
    period_starts = [
        times.format_date(truncate(day))
        for truncate in (times.monday_of, times.first_of_month)
    ]
    df = spark.range(-20_000, 700_000, 997).select(
        "id", times.format_hour(hour), times.format_partition_key(hour), *period_starts
    )
    for hour_number, *actual in df.collect():
        expected = Hour(hour_number)
        monday = expected.day - timedelta(expected.day.weekday())
        assert actual == [
            expected.text,
            expected.key,
            str(monday),
            str(expected.day.replace(day=1)),
        ]
        assert Hour.before_key(expected.key) == expected
