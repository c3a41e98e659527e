"""Tests for multi-partition runs and run log maintenance. The malformed lines are synthetic."""

import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhour.execution import create_local_df
from tallyhour.operators.grid import with_cell_partition_columns, get_run_outcomes
from tallyhour.operators.lines import with_partition_columns
from tallyhour.operators.rollup import ROLLUP_COLUMNS
from tallyhour.partitions import HourRange
from tallyhour.period import Period
from tallyhour.plans import backfill
from tallyhour.plans.backfill import catch_up, refresh_stale, run_backfill, run_schedule
from tallyhour.plans.hourly import run_hour
from tallyhour.plans.run_history import compact_log, purge_canceled
from tallyhour.schemas import HOUR, RUN_STEP_SCHEMA
from tallyhour.sources import journal
from tallyhour.sources.landing import Folder
from tests.support import (
    get_data_file_mtimes,
    write_landing_file,
    make_event,
    make_events_df,
    make_json_line,
    collect_row_counts,
    stopped_at,
    get_hourly_totals,
    parse_utc,
)

TEN = "2024-01-05 10:00:00"
ELEVEN = "2024-01-05 11:00:00"
NEXT_DAY = "2024-01-06 10:00:00"
JAN_5_HOURS = HourRange.of_days(date(2024, 1, 5), date(2024, 1, 5))


@pytest.fixture
def two_days(deployment):
    write_landing_file(
        deployment,
        "a.json.gz",
        [make_json_line(TEN), make_json_line(TEN, who=2), make_json_line(NEXT_DAY)],
    )
    write_landing_file(
        deployment,
        "a.json.gz",
        [make_json_line(NEXT_DAY), make_json_line(TEN)],
        day="2024-01-06",
    )
    return deployment


def log_steps(deployment, *steps):
    common_fields = {
        "partition_key": "2024-01-05-11:00",
        "data_origin": "prod-app",
        "started_at": parse_utc("2024-01-05 11:15"),
    }
    rows = [
        {"run_id": run_id, "step_name": name, "status": status, **common_fields}
        for run_id, name, status in steps
    ]
    deployment.run_log.append(create_local_df(deployment.spark, rows, RUN_STEP_SCHEMA))


def test_backfill_matches_individual_hourly_runs(two_days):
    hourly_deployment = replace(two_days, root=two_days.path("one-by-one"))
    for key in ("2024-01-06-11:00", "2024-01-05-11:00"):
        run_hour(hourly_deployment, key, "prod-app")

    assert run_backfill(two_days) == []

    assert collect_row_counts(
        two_days.rollups.read(), *ROLLUP_COLUMNS
    ) == collect_row_counts(hourly_deployment.rollups.read(), *ROLLUP_COLUMNS)
    log_df = two_days.run_log.read()
    assert collect_row_counts(log_df, "step_name", "status") == {
        ("ingest", "SKIPPED"): 6 * 24 * 4 - 48,
        ("ingest", "SUCCESS"): 48,
        ("rollup", "SUCCESS"): 48,
        ("load", "SUCCESS"): 48,
    }
    assert max(collect_row_counts(log_df, "run_id", "step_name").values()) == 12


def test_restart_processes_only_incomplete_partitions(two_days):
    with stopped_at(backfill, "load_runs", call=2):
        run_backfill(two_days, days_per_pass=1)
    assert get_hourly_totals(two_days.rollups) == {TEN: 2}
    mtimes_before = get_data_file_mtimes(two_days.rollups)

    run_backfill(two_days)

    assert get_hourly_totals(two_days.rollups) == {TEN: 2, NEXT_DAY: 1}
    assert mtimes_before.items() <= get_data_file_mtimes(two_days.rollups).items()
    loads_df = two_days.run_log.read().filter(
        "step_name = 'load' AND status = 'SUCCESS'"
    )
    assert set(collect_row_counts(loads_df, "partition_key").values()) == {1}


def test_failed_folder_is_reprocessed_after_repair(two_days):
    write_landing_file(two_days, "b.json.gz", ["{oops"])
    assert run_backfill(two_days, origins=["prod-app"]) == [
        Folder("prod-app", date(2024, 1, 5))
    ]
    assert get_hourly_totals(two_days.rollups) == {NEXT_DAY: 1}

    write_landing_file(
        two_days, "b.json.gz", [make_json_line(TEN), make_json_line(ELEVEN)]
    )
    assert run_backfill(two_days, "2024-01-05-11:00", "2024-01-05-11:00") == []
    assert get_hourly_totals(two_days.rollups) == {TEN: 3, NEXT_DAY: 1}


def test_far_future_folder_adds_only_its_own_day(two_days):
    write_landing_file(
        two_days, "a.json.gz", [make_json_line("9000-01-01 10:00:00")], day="9000-01-01"
    )
    run_backfill(two_days, "2024-01-06-01:00", origins=["prod-app"])
    assert get_hourly_totals(two_days.rollups) == {
        NEXT_DAY: 1,
        "9000-01-01 10:00:00": 1,
    }
    assert len(collect_row_counts(two_days.run_log.read(), "partition_key")) == 48


def test_load_is_provisional_until_hour_ends(deployment):
    future_hour = "2999-01-01 10:00:00"
    for count in (1, 2):
        write_landing_file(
            deployment,
            f"{count}.json.gz",
            [make_json_line(future_hour)],
            day="2999-01-01",
        )
        run_backfill(deployment, origins=["prod-app"])
        assert get_hourly_totals(deployment.rollups) == {future_hour: count}
    assert set(
        collect_row_counts(
            deployment.run_log.read().filter("step_name = 'load'"), "status"
        )
    ) == {("PROVISIONAL",)}


def test_backfill_retries_failed_ingest_after_catch_up(deployment):
    write_landing_file(deployment, "a.json.gz", [make_json_line(TEN), "{oops"])
    run_hour(deployment, "2024-01-05-11:00", "prod-app")
    catch_up(deployment, JAN_5_HOURS)

    write_landing_file(
        deployment, "a.json.gz", [make_json_line(TEN), make_json_line(ELEVEN)]
    )

    assert run_backfill(deployment) == []
    assert get_hourly_totals(deployment.rollups) == {TEN: 1, ELEVEN: 1}


def test_truncated_gzip_fails_only_its_own_folder(two_days):
    path = write_landing_file(
        two_days,
        "cut.json.gz",
        [make_json_line(TEN, identifier) for identifier in range(5000)],
    )
    path.write_bytes(path.read_bytes()[:-100])

    assert run_backfill(two_days, origins=["prod-app"]) == [
        Folder("prod-app", date(2024, 1, 5))
    ]
    assert get_hourly_totals(two_days.rollups) == {NEXT_DAY: 1}


def test_schedule_runs_each_elapsed_hour_once_with_files_available_at_run_time(
    deployment,
):
    deployment, first_key = (
        replace(deployment, origins=["prod-app"]),
        "2024-01-05-10:00",
    )
    arrivals = {
        "11:15": [make_json_line(TEN)],
        "11:15:01": [make_json_line(TEN), make_json_line(ELEVEN)],
        "12:30": ["{oops"],
    }
    for index, (time, lines) in enumerate(arrivals.items()):
        os.utime(
            write_landing_file(deployment, f"{index}.json.gz", lines),
            (0, parse_utc(f"2024-01-05 {time}").timestamp()),
        )

    for time in ("10:15", "11:15"):
        run_schedule(deployment, parse_utc(f"2024-01-05 {time}"), first_key)
    with stopped_at(backfill, "load_runs"):
        run_schedule(deployment, parse_utc("2024-01-05 12:15"), first_key)
    failures = [
        run_schedule(deployment, parse_utc(f"2024-01-05 {time}"), first_key)
        for time in ("12:20", "13:00", "13:59")
    ]

    assert failures == [[], [Folder("prod-app", date(2024, 1, 5))], []]
    assert get_hourly_totals(deployment.rollups) == {TEN: 1, ELEVEN: 1}
    assert collect_row_counts(deployment.lake.read(), HOUR) == {(TEN,): 2, (ELEVEN,): 1}
    outcomes = sorted(
        collect_row_counts(
            with_cell_partition_columns(get_run_outcomes(deployment.run_log.read())),
            HOUR,
            "outcome",
        )
    )
    assert [outcome for _, outcome in outcomes] == [
        "skipped",
        "loaded",
        "loaded",
        "failed",
    ]


def test_catch_up_loads_missing_partitions_and_refresh_reloads_stale_ones(
    spark, deployment
):
    events = [
        make_event(TEN),
        make_event(TEN, received="2024-01-05 11:15:01"),
        make_event(ELEVEN),
        make_event(NEXT_DAY),
    ]
    deployment.lake.overwrite(with_partition_columns(make_events_df(spark, events)))
    log_steps(deployment, (1, "load", "SUCCESS"))

    assert catch_up(deployment, JAN_5_HOURS) == 24 * 4 - 1
    assert get_hourly_totals(deployment.rollups) == {ELEVEN: 1}
    assert catch_up(deployment, JAN_5_HOURS) == 0

    assert refresh_stale(deployment, Period(deployment, JAN_5_HOURS).events) == 1
    assert get_hourly_totals(deployment.rollups) == {TEN: 2, ELEVEN: 1}
    assert refresh_stale(deployment, Period(deployment, JAN_5_HOURS).events) == 0


def test_purge_deletes_canceled_runs_without_successful_load(deployment):
    run_log = deployment.run_log
    log_steps(
        deployment,
        (1, "ingest", "SUCCESS"),
        (1, "rollup", "CANCELED"),
        (2, "ingest", "FAILURE"),
    )
    log_steps(deployment, (3, "ingest", "CANCELED"), (3, "load", "SUCCESS"))

    assert purge_canceled(run_log) == 1
    assert run_log.read().filter(F.col("run_id") == 1).count() == 2

    with stopped_at(journal, "_apply_step"):
        purge_canceled(run_log, dry_run=False)
    log_steps(deployment, (4, "ingest", "SUCCESS"))
    assert collect_row_counts(run_log.read(), "run_id") == {(2,): 1, (3,): 2, (4,): 1}

    compact_log(run_log)
    assert collect_row_counts(run_log.read(), "run_id") == {(2,): 1, (3,): 2, (4,): 1}
    assert len(get_data_file_mtimes(run_log.table)) == 1
