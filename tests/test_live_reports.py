"""Tests for reports on a deployment's bucket, stage and tables. Invalid lines and files are synthetic test data."""

import os
from datetime import date
from pathlib import Path

import pytest

from tallyhour.deployment import Deployment
from tallyhour.execution import session_settings
from tallyhour.partitions import HourRange
from tallyhour.period import Period
from tallyhour.plans.hourly import run_hour
from tallyhour.queries.registry import QUERIES
from tallyhour.reports.live import REPORTS
from tests.support import (
    write_landing_file,
    make_json_line,
    collect_row_counts,
    stage_file,
    parse_utc,
)

TEN = "2024-01-05 10:00:00"
ELEVEN = "2024-01-05 11:00:00"
JAN_5_HOURS = HourRange.of_days(date(2024, 1, 5), date(2024, 1, 5))


@pytest.fixture(scope="module")
def period(spark, tmp_path_factory):
    """Build a one-day period with one hourly run, a redelivered file and a folder with a malformed line."""
    root = tmp_path_factory.mktemp("live")
    deployment = Deployment(
        spark, str(root), str(root / "landing"), ["prod-app", "something-else"]
    )
    lines = [
        make_json_line(TEN),
        make_json_line(TEN, another_id=8),
        make_json_line(ELEVEN),
        make_json_line("2024-01-03 10:00:00"),
    ]
    on_time_paths = [
        write_landing_file(deployment, "a.json.gz", lines),
        write_landing_file(deployment, "reversed.json.gz", lines[::-1]),
        write_landing_file(
            deployment,
            "a.json.gz",
            [make_json_line(TEN), "", "{oops"],
            origin="something-else",
        ),
        write_landing_file(deployment, "a.json.gz", ["{another day"], day="2024-01-06"),
        write_landing_file(deployment, "a.json.gz", lines, origin="retired"),
    ]
    for path in on_time_paths:
        os.utime(path, (0, parse_utc("2024-01-05 12:00").timestamp()))
    write_landing_file(deployment, "again.json.gz", lines)
    run_hour(deployment, "2024-01-05-11:00", "prod-app")
    stage_file(
        deployment, "aggregates/rollups/foreign.parquet", [{"event_count": "many"}]
    )
    return Period(deployment, JAN_5_HOURS)


EXPECTED_REPORTS = {
    "ingest_run_report": (
        ["event_origin", "total_target_files", "good_lines", "outcome"],
        {("prod-app", 3, 12, "ok"), ("something-else", 1, 1, "failed")},
    ),
    "quarantine_bad_lines": (
        ["object_key", "line_no"],
        {("some-partition/something-else/2024-01-05/a.json.gz", 3)},
    ),
    "misfiled_events": (["days_off", "event_count", "file_count"], {(2, 3, 3)}),
    "redelivered_files": (["event_origin", "line_count"], {("prod-app", 4)}),
    "files_never_ingested": (["reason"], {("too_late",), ("unknown_origin",)}),
    "staged_file_outcomes": (
        ["outcome", "row_count"],
        {("already_loaded", 2), ("bad_value", 1)},
    ),
    "reconcile_warehouse_to_lake": (
        ["occurred_at_hour_utc", "verdict"],
        {(TEN, "match"), (ELEVEN, "lake_only")},
    ),
    "daily_activity_rollup": (["another_id", "event_count"], {("7", 3), ("8", 3)}),
    "rolling_active_identifiers": (
        ["event_origin", "active_28d"],
        {("prod-app", 1), ("something-else", 0)},
    ),
    "lapse_risk_model": (["event_count", "idle_days", "lapse_risk"], {(12, 0, None)}),
    "stale_partitions": ([], set()),
    "files_loaded_twice": ([], set()),
    "load_restatements": ([], set()),
    # A single day provides no baseline for anomaly detection, and the lake contains only one origin.
    "hourly_volume_anomalies": ([], set()),
    "approx_origin_overlap": ([], set()),
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_returns_expected_rows(period, name):
    columns, expected = EXPECTED_REPORTS[name]
    assert collect_row_counts(REPORTS[name](period), *columns) == dict.fromkeys(
        expected, 1
    )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in EXPECTED_REPORTS]
)
def test_report_is_registered_and_returns_rows(period, name):
    assert name in QUERIES and REPORTS[name](period).take(1)


def test_line_numbers_are_continuous_across_file_splits(spark, deployment):
    path = Path(
        deployment.landing_root, "some-partition/prod-app/2024-01-05/plain.json"
    )
    path.parent.mkdir(parents=True)
    path.write_text("".join(f"{line_no}\n" for line_no in range(1, 2001)))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = deployment.landing.as_extract(numbered=True).raw_lines

    assert collect_row_counts(lines_df, "line_no", "line_text") == {
        (line_no, str(line_no)): 1 for line_no in range(1, 2001)
    }


@pytest.mark.parametrize(
    "name", ["quarantine_bad_lines", "misfiled_events", "files_never_ingested"]
)
def test_report_is_empty_for_new_deployment(deployment, name):
    assert REPORTS[name](Period(deployment, JAN_5_HOURS)).isEmpty()
