"""Boundary-case tests for the queries, using small synthetic datasets and hand-calculated expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tallyhour.queries.registry import QUERIES
from tallyhour.schemas import (
    HOUR,
    IDENTIFIER,
    ORIGIN,
    RUN_TIMESTAMP,
    WAREHOUSE_ROLLUP_SCHEMA,
)
from tests.extracts import write_extract
from tests.support import make_event, make_rollup_row, collect_row_counts, parse_utc

TEN = "2024-01-05 10:00:00"
ELEVEN = "2024-01-05 11:00:00"
ALL_HOURS = [
    f"{parse_utc('2024-01-01') + timedelta(hours=offset):%F %T}"
    for offset in range(720)
]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables plus one origin and collects some or all columns."""

    def run_query(query_name, *columns, **tables):
        data_dir = write_extract(
            tmp_path, {"event_origins": [{ORIGIN: "prod-app"}], **tables}
        )
        return collect_row_counts(QUERIES[query_name](spark, data_dir), *columns)

    return run_query


def rows(*expected):
    return Counter(expected)


def step(status, name="load", key=None, started=TEN, **overrides):
    step_fields = {
        "step_name": name,
        "status": status,
        "partition_key": key,
        "started_at": parse_utc(started),
    }
    return {"run_id": 1, "data_origin": "prod-app", **step_fields, **overrides}


def test_mapped_feed_uses_non_negative_modulo(result):
    feed = [
        (-1, '{"k":-3}'),
        (-1, '{"k":"3"}'),
        (8, '{"k":2147483648}'),
        (None, '{"k":4.0}'),
        (2, '{"j":1,"k":4}'),
    ]
    events = [
        {"ts": parse_utc(TEN), "user_id": user_id, "props": props}
        for user_id, props in feed
    ] + [{"user_id": 1}]
    assert result(
        "rollup_mapped_feed",
        IDENTIFIER,
        "another_id",
        ORIGIN,
        "event_count",
        events=events,
    ) == rows(
        ("7", "1", "why-not-a-fourth", 2),
        (None, None, "prod-app", 1),
        (None, None, "why-not-a-fourth", 1),
        ("2", "0", "a-third-place", 1),
    )


def test_keep_latest_loads_deduplicates_and_retains_hours_with_only_null_run_timestamps(
    result,
):
    hour_ten_rows = [
        make_rollup_row(TEN, count, run_ts)
        for count, run_ts in [(1, None), (2, "a"), (3, "b"), (3, "b"), (4, "b")]
    ]
    rollups = [
        *hour_ten_rows,
        make_rollup_row(ELEVEN, 5, None),
        make_rollup_row(ELEVEN, 6, None),
    ]
    assert result(
        "keep_latest_loads", "event_count", RUN_TIMESTAMP, warehouse_rollups=rollups
    ) == rows((3, "b"), (4, "b"), (5, None), (6, None))


def test_typed_rollup_counts_failed_casts_excluding_null_inputs(result):
    boundary_row = make_rollup_row(
        TEN,
        2**63 - 1,
        None,
        a_unique_identifier=str(-(2**63)),
        occurred_at_date_utc=TEN,
    )
    invalid_row = make_rollup_row(
        "2024-02-30 10:00:00",
        2**63,
        f"{TEN}.1234567",
        a_unique_identifier=str(2**63),
        another_id=" 7",
    )
    columns = "occurred_date", IDENTIFIER, "event_count", "failed_conversions"
    assert result(
        "typed_rollup_table", *columns, warehouse_rollups=[boundary_row, invalid_row]
    ) == rows((date(2024, 1, 5), -(2**63), 2**63 - 1, 0), (None, None, None, 6))


def test_deduplication_ignores_only_arrival_time(result):
    long_prefix = "x" * 300
    events = [
        make_event(raw=payload)
        for payload in (None, "", long_prefix + "a", long_prefix + "b")
    ] + [make_event(raw=None, received=ELEVEN)] * 2
    assert result(
        "deduplicated_rollup", "event_count", "delivery_count", activity_events=events
    ) == rows((4, 6))


def test_outages_span_midnight_and_stop_at_end_of_partition_range(result):
    missing_hours = [ALL_HOURS[index] for index in (23, 24, 719)]
    events = [make_event(hour) for hour in ALL_HOURS if hour not in missing_hours] + [
        make_event("2024-01-31"),
        make_event(None),
    ]
    assert result(
        "missing_partitions",
        "target_hour",
        "outage_start",
        "outage_hours",
        activity_events=events,
    ) == rows(
        (missing_hours[0], missing_hours[0], 2),
        (missing_hours[1], missing_hours[0], 2),
        (missing_hours[2], missing_hours[2], 1),
    )


def test_backfill_batches_contain_up_to_twelve_partitions_across_gaps(result):
    partition_keys = [
        f"{parse_utc(hour) + timedelta(minutes=80):%F-%H:%M}" for hour in ALL_HOURS
    ]
    steps = [
        step("SUCCESS", key=key) for key in [partition_keys[5], *partition_keys[14:]]
    ] + [step("FAILURE", key=partition_keys[0])]
    events = [make_event(ALL_HOURS[index]) for index in (0, 0, 5, 12)]
    assert result("backfill_batches", run_steps=steps, activity_events=events) == rows(
        ("prod-app", 0, "2024-01-01-01:00", "2024-01-01-13:00", 12, 3),
        ("prod-app", 1, "2024-01-01-14:00", "2024-01-01-14:00", 1, 0),
    )


def test_step_metrics_skip_null_and_nan_and_group_by_utc_date(result):
    steps = [
        step("SUCCESS", total_target_files=0, query_duration_seconds=2.0),
        step("FAILURE", total_target_files=3, query_duration_seconds=float("nan")),
        step(
            "CANCELED", started="2024-01-05 23:59:59.999999", query_duration_seconds=5.0
        ),
        step("STARTED", started="2024-01-06"),
    ]
    assert result("run_step_metrics", run_steps=steps) == rows(
        ("2024-01-05", "prod-app", "load", 3, 1, 1, 1, 1, 3, 7.0, 5.0),
        ("2024-01-06", "prod-app", "load", 1, 0, 0, 0, 0, None, None, None),
    )


def test_volume_anomaly_requires_more_than_five_deviations(result):
    counts = [11, 12, 1, 0] + [6] * 26
    events = [
        make_event(ALL_HOURS[day * 24])
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    assert result("hourly_volume_anomalies", activity_events=events) == rows(
        ("2024-01-02 00:00:00", "prod-app", 12, 6.0, 0.0, "spike"),
        ("2024-01-04 00:00:00", "prod-app", 0, 6.0, 0.0, "drop"),
    )


def test_column_drift_counts_a_file_once_and_ignores_case(result):
    columns = WAREHOUSE_ROLLUP_SCHEMA.names
    headers = [
        [*columns, "EVENT_COUNT", "Note", "note", None],
        [*columns[:-1], "note"],
        None,
    ]
    files = [
        {
            "stage_file_id": file_id,
            "file_path": f"aggregates/rollups/{file_id}.parquet",
            "column_names": header,
        }
        for file_id, header in enumerate(headers)
    ]
    assert result(
        "staged_column_drift",
        staged_files=files,
        staged_rows=[{"stage_file_id": 0}] * 2,
    ) == rows(
        ("event_count", "repeated", 1, 2),
        ("note", "extra", 2, 2),
        ("_surrogate_key", "missing", 1, 0),
    )


def test_reloads_are_classified_as_forced_rewritten_or_both(result):
    checksums_by_path = {"forced": "aa", "rewritten": "ab", "both": "aab", "once": "a"}
    history = [
        {"file_path": path, "checksum": checksum, "status": "LOADED"}
        for path in checksums_by_path
        for checksum in checksums_by_path[path]
    ]
    history += [
        {**history[-1], "status": "LOAD_FAILED"},
        {**history[-1], "target_table": "trial"},
    ]
    columns = "file_path", "load_count", "version_count", "cause"
    assert result("files_loaded_twice", *columns, load_history=history) == rows(
        ("forced", 2, 1, "forced"),
        ("rewritten", 2, 2, "rewritten"),
        ("both", 3, 2, "both"),
    )


def test_quality_profile_checks_timestamp_bounds_with_microsecond_precision(result):
    event_times = [
        None,
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        TEN,
        TEN,
        f"{TEN}.000001",
    ]
    events = [make_event(event_time, received=TEN) for event_time in event_times] + [
        make_event(TEN, None, event_type="")
    ]
    assert result("event_quality_profile", activity_events=events) == rows(
        ("2024-01-05", "prod-app", 7, 1, 1, 0, 0, 1, 1, 1)
    )


def test_hour_completeness_wait_cutoff_is_inclusive(result):
    arrival_times = [
        ELEVEN,
        "2024-01-05 11:15",
        "2024-01-05 11:15:00.000001",
        "2024-01-08 11:00:01",
    ]
    events = [
        make_event(TEN, received=arrival_time) for arrival_time in arrival_times
    ] + [make_event(None)]
    assert result(
        "hour_completeness", "wait_minutes", "complete_share", activity_events=events
    ) == rows((0, 0.25), (15, 0.5), (60, 0.75), (360, 0.75), (1440, 0.75), (4320, 0.75))


def test_surrogate_keys_collide_across_devices_but_distinguish_empty_string_from_null(
    result,
):
    events = [
        make_event(event_type=None, another_id=device_id) for device_id in (1, 1, None)
    ] + [make_event(event_type="")]
    assert result("surrogate_key_collisions", activity_events=events) == rows(
        (f"prod-app|2024-01-05|{TEN}|1", 2, 3, 2)
    )


def test_warehouse_row_can_fail_multiple_checks(result):
    rollups = [
        make_rollup_row(TEN, 1),
        make_rollup_row(TEN, 0),
        make_rollup_row("2024-01-05 10:30:00"),
        make_rollup_row(None, None),
    ]
    assert result("warehouse_row_checks", warehouse_rollups=rollups) == rows(
        ("prod-app", 4, 2, 1, 2, 1, 1)
    )


def test_restatements_compare_consecutive_loads(result):
    loads = {"1": {"a": 1, "b": None}, "2": {"a": 2, "b": 0}, "3": {"b": 0, "c": None}}
    rollups = [
        make_rollup_row(TEN, count, run_ts, event_type=event_type)
        for run_ts in loads
        for event_type, count in loads[run_ts].items()
    ]
    columns = "load_stamp", "event_type", "old_count", "new_count", "change_kind"
    assert result(
        "load_restatements",
        *columns,
        warehouse_rollups=[*rollups, rollups[0], make_rollup_row(ELEVEN)],
    ) == rows(
        ("2", "a", 1, 2, "changed"),
        ("3", "a", 2, None, "removed"),
        ("3", "c", None, 0, "added"),
    )


def test_null_event_type_is_distinguished_from_subtotal(result):
    events = [
        make_event(event_type=None),
        make_event(),
        make_event(who=None),
        make_event(who=2),
        make_event(None, who=3),
    ]
    columns = "total_level", "event_type", "event_count", "identifiers"
    actual = result("activity_subtotals", *columns, activity_events=events)
    expected_by_type = [
        (level, *counts)
        for level in (0, 2, 4, 6)
        for counts in [(None, 1, 1), ("click", 3, 2)]
    ]
    assert actual == rows(
        *expected_by_type, *[(level, None, 4, 2) for level in (1, 3, 5, 7)]
    )


def test_top_identifiers_break_rank_ten_tie_by_smaller_identifier(result):
    events = (
        [make_event(who=99)] * 9
        + [make_event(who=identifier) for identifier in range(9, -2, -1)]
        + [make_event(who=None)]
    )
    assert result(
        "top_identifiers_daily",
        "activity_rank",
        IDENTIFIER,
        "event_share",
        activity_events=events,
    ) == rows((1, 99, 0.45), *[(rank, rank - 3, 0.05) for rank in range(2, 11)])


def test_retention_weeks_start_on_monday_at_utc_midnight(result):
    visits = {
        1: ["2024-01-07 23:59:59", "2024-01-08"],
        2: ["2024-01-01"],
        3: ["2023-12-31", "2024-01-14"],
    }
    events = [
        make_event(event_time, identifier)
        for identifier in visits
        for event_time in visits[identifier]
    ]
    assert result("weekly_retention", activity_events=events) == rows(
        ("2024-01-01", 0, 2, 2, 1.0),
        ("2024-01-01", 1, 1, 2, 0.5),
        ("2024-01-08", 0, 1, 1, 1.0),
    )


def test_most_frequent_event_type_ignores_nulls_and_breaks_ties_by_code_point(result):
    events = [
        make_event(TEN, event_type=event_type) for event_type in (None, None, "a", "B")
    ]
    events += [
        make_event("2024-01-06", another_id=None, event_type=None, event_origin="x"),
        make_event(None),
    ]
    assert result("identifier_activity_summary", activity_events=events) == rows(
        (1, parse_utc(TEN), parse_utc("2024-01-06"), 5, 2, 1, 2, "B")
    )


def test_a_gap_of_exactly_thirty_minutes_continues_a_session(result):
    event_times = [
        "2024-01-05 23:30",
        "2024-01-06 00:00",
        "2024-01-06 00:00",
        "2024-01-06 00:30:00.000001",
    ]
    events = [
        make_event(event_time, event_type=event_type)
        for event_time, event_type in zip(event_times, ["a", "A", None, None])
    ]
    assert result("activity_sessions", activity_events=events) == rows(
        (1, "prod-app", parse_utc(event_times[0]), parse_utc(event_times[1]), 3, 2),
        (1, "prod-app", parse_utc(event_times[3]), parse_utc(event_times[3]), 1, 0),
    )


def test_payload_latency_accepts_only_one_to_nine_digits(result):
    values = [
        "999999999",
        '"001"',
        "1000000000",
        "-0",
        "1.0",
        "1e2",
        "null",
        '1}{"ms":1',
    ]
    events = [make_event(raw=f'{{"ms":{value}}}') for value in values]
    columns = HOUR, "event_count", "measured_events", "total_ms", "max_ms", "mean_ms"
    assert result("payload_latency_rollup", *columns, activity_events=events) == rows(
        (TEN, 8, 2, 10**9, 10**9 - 1, 5e8)
    )
