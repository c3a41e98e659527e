"""Tests for the scheduled hourly job, using real gzipped files. The truncated lines are synthetic."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest

from tallyhour.deployment import ROLLUP_TABLE, Deployment
from tallyhour.execution import run_concurrently, session_settings
from tallyhour.plans import hourly
from tallyhour.plans.hourly import run_hour
from tallyhour.plans.loading import load_stage
from tallyhour.plans.staging import stage_partition
from tallyhour.queries import sql_parts as sql
from tallyhour.queries.extract import Extract
from tallyhour.schemas import HOUR, ORIGIN, RUN_TIMESTAMP, WAREHOUSE_ROLLUP_SCHEMA
from tallyhour.sources.run_log import RunLog
from tallyhour.sources.stage import ROLLUP_FILE_PATTERN
from tallyhour.sources.tables import BY_DAY, BY_PARTITION
from tests.support import (
    as_multiset,
    get_data_file_mtimes,
    write_landing_file,
    failing_at,
    make_json_line,
    collect_row_counts,
    run_sql,
    stopped_at,
    get_hourly_totals,
    parse_utc,
)

KEY = "2024-01-05-11:15"
TEN = "2024-01-05 10:00:00"


def read_run_log(deployment, *column_names):
    return [
        tuple(row)
        for row in deployment.run_log.read()
        .orderBy("started_at")
        .select(*column_names)
        .collect()
    ]


def test_run_loads_previous_hour_from_its_own_folder(deployment):
    write_landing_file(
        deployment,
        "a.json.gz",
        [
            make_json_line(),
            "",
            make_json_line("2024-01-05T05:59:59-05:00"),
            make_json_line("2024-01-05T11:00:00Z"),
        ],
    )
    write_landing_file(
        deployment,
        "deeper/b.json.gz",
        [make_json_line(who=None, event_type=None), make_json_line(None)],
    )
    write_landing_file(
        deployment, "other-origin.json.gz", [make_json_line()], origin="something-else"
    )
    write_landing_file(
        deployment, "other-day.json.gz", [make_json_line()], day="2024-01-06"
    )

    assert run_hour(deployment, KEY, "prod-app").status == "SUCCESS"

    rollups_df = deployment.rollups.read()
    assert rollups_df.schema == WAREHOUSE_ROLLUP_SCHEMA
    assert collect_row_counts(rollups_df.drop(RUN_TIMESTAMP)) == {
        (
            "2024-01-05",
            TEN,
            "1",
            "7",
            "click",
            2,
            "prod-app",
            f"prod-app|click|2024-01-05|{TEN}|1",
        ): 1,
        (
            "2024-01-05",
            TEN,
            None,
            "7",
            None,
            1,
            "prod-app",
            f"prod-app|2024-01-05|{TEN}",
        ): 1,
    }
    assert (
        timedelta(0)
        < datetime.now(timezone.utc) - parse_utc(rollups_df.first()[RUN_TIMESTAMP])
        < timedelta(minutes=10)
    )
    assert read_run_log(
        deployment,
        "step_name",
        "status",
        "data_origin",
        "target_hour",
        "total_target_files",
    ) == [
        ("ingest", "SUCCESS", "prod-app", TEN, 2),
        ("rollup", "SUCCESS", "prod-app", TEN, 1),
        ("load", "SUCCESS", "prod-app", TEN, 1),
    ]
    assert all(
        seconds.is_integer()
        for (seconds,) in read_run_log(deployment, "query_duration_seconds")
    )


def test_rerun_overwrites_its_hour_and_late_event_preserves_other_partitions(
    deployment,
):
    write_landing_file(deployment, "a.json.gz", [make_json_line(), make_json_line()])
    run_hour(deployment, KEY, "prod-app")
    write_landing_file(deployment, "late.json.gz", [make_json_line()])
    run_hour(deployment, KEY, "prod-app")
    write_landing_file(
        deployment,
        "b.json.gz",
        [make_json_line(), make_json_line("2024-01-06T23:00:00Z")],
        day="2024-01-06",
    )
    run_hour(deployment, "2024-01-07-00:00", "prod-app")

    assert get_hourly_totals(deployment.rollups) == {TEN: 3, "2024-01-06 23:00:00": 1}
    assert collect_row_counts(deployment.lake.read(), HOUR)[(TEN,)] == 4

    run_hour(deployment, KEY, "prod-app")
    assert get_hourly_totals(deployment.rollups)[TEN] == 3
    assert collect_row_counts(deployment.lake.read(), HOUR)[(TEN,)] == 4


def test_ingests_entire_extract_folder_and_logs_file_count(spark, awkward_extract):
    deployment = Extract(spark, awkward_extract).trial_with_bucket()
    run_hour(deployment, "2024-02-01-00:00", "prod-app")

    valid_rows_sql = f"WITH {sql.LANDING_CTE} FROM good WHERE event_origin = 'prod-app' AND folder_day = '2024-01-31'"
    expected = run_sql(awkward_extract, valid_rows_sql).select(["object_key"])
    assert collect_row_counts(deployment.lake.read(), "object_key") == as_multiset(
        expected
    )
    assert read_run_log(deployment, "total_target_files")[0] == (2,)


@pytest.mark.parametrize(
    "layout", [BY_PARTITION, BY_DAY], ids=["by partition", "by day"]
)
def test_rerun_clears_hour_with_no_remaining_events(deployment, layout):
    deployment = replace(deployment, rollup_layout=layout)
    write_landing_file(deployment, "a.json.gz", [make_json_line()])
    run_hour(deployment, KEY, "prod-app")

    write_landing_file(
        deployment, "a.json.gz", [make_json_line("2024-01-05T09:30:00Z")]
    )
    run_hour(deployment, KEY, "prod-app")

    assert (
        get_hourly_totals(deployment.rollups)
        == get_hourly_totals(deployment.staged_rollups)
        == {}
    )
    assert collect_row_counts(deployment.lake.read(), HOUR) == {
        ("2024-01-05 09:00:00",): 1
    }


def test_load_after_hourly_job_is_noop(deployment):
    write_landing_file(deployment, "a.json.gz", [make_json_line()])
    run_hour(deployment, KEY, "prod-app")
    assert get_hourly_totals(
        load_stage(deployment, deployment.stage, ROLLUP_FILE_PATTERN, ROLLUP_TABLE)
    ) == {TEN: 1}
    assert collect_row_counts(deployment.load_history.read(), "status") == {
        ("LOADED",): 1
    }


def test_skips_corrupt_staged_file_and_logs_failure(deployment, monkeypatch):
    def stage_and_corrupt(*args, **kwargs):
        stage_partition(*args, **kwargs)
        for path in get_data_file_mtimes(deployment.staged_rollups):
            path.write_text("made-up damage")

    write_landing_file(deployment, "a.json.gz", [make_json_line()])
    monkeypatch.setattr(hourly, "stage_partition", stage_and_corrupt)
    run_hour(deployment, KEY, "prod-app")

    assert read_run_log(deployment, "step_name", "status")[-1] == ("load", "FAILURE")
    assert collect_row_counts(deployment.load_history.read(), "status", "outcome") == {
        ("LOAD_FAILED", "unreadable"): 1
    }


def test_session_storage_settings_apply_to_bucket_lake_and_stage(spark, tmp_path):
    local_deployment = Deployment(spark, str(tmp_path), str(tmp_path / "landing"))
    write_landing_file(local_deployment, "a.json.gz", [make_json_line()])
    write_landing_file(local_deployment, "_b", [make_json_line()])

    # These paths resolve only through a Hadoop file system configured with this ViewFS mount.
    with session_settings(
        spark, {"fs.viewfs.mounttable.remote.link./data": tmp_path.as_uri()}
    ):
        run_hour(
            Deployment(spark, "viewfs://remote/data", "viewfs://remote/data/landing"),
            KEY,
            "prod-app",
        )

    assert get_hourly_totals(local_deployment.rollups) == {TEN: 2}


def test_skips_run_without_input_files(deployment):
    assert run_hour(deployment, KEY, "prod-app").status == "SKIPPED"
    assert read_run_log(
        deployment, "status", "total_target_files", "query_duration_seconds"
    ) == [("SKIPPED", 0, None)]
    assert get_hourly_totals(deployment.rollups) == {}


def test_single_malformed_line_fails_run(deployment):
    write_landing_file(
        deployment, "a.json.gz", [make_json_line(), make_json_line()[:20]]
    )
    assert run_hour(deployment, KEY, "prod-app").bad_lines == {"malformed": 1}
    assert read_run_log(deployment, "step_name", "status", "detail") == [
        ("ingest", "FAILURE", "bad lines: 1 malformed")
    ]
    assert deployment.lake.is_empty() and deployment.rollups.is_empty()


def test_empty_hour_loads_successfully(deployment):
    write_landing_file(
        deployment, "a.json.gz", [make_json_line("2024-01-05T01:00:00Z")]
    )
    run_hour(deployment, KEY, "prod-app")
    assert read_run_log(deployment, "step_name", "status")[-1] == ("load", "SUCCESS")
    assert get_hourly_totals(deployment.rollups) == {}


@pytest.mark.parametrize(
    ("key", "origin"),
    [("2024-01-05", "prod-app"), (KEY, "Prod-App"), (KEY, "../prod-app")],
)
def test_rejects_invalid_parameters(deployment, key, origin):
    with pytest.raises(ValueError):
        run_hour(deployment, key, origin)


def test_interrupted_runs_are_logged_and_can_be_retried(deployment):
    write_landing_file(deployment, "a.json.gz", [make_json_line(), make_json_line()])
    with failing_at(hourly, "ingest_folders", error=OSError), pytest.raises(OSError):
        run_hour(deployment, KEY, "prod-app")
    with stopped_at(hourly, "ingest_folders"):
        run_hour(deployment, KEY, "prod-app")
    assert read_run_log(deployment, "status") == [("FAILURE",), ("CANCELED",)]

    with stopped_at(RunLog, "append", call=3):
        run_hour(deployment, KEY, "prod-app")
    run_hour(deployment, KEY, "prod-app")
    assert get_hourly_totals(deployment.rollups) == {TEN: 2}


def test_origins_can_run_concurrently(spark, deployment):
    for origin in deployment.origins:
        write_landing_file(deployment, "a.json.gz", [make_json_line()], origin=origin)
    original_settings = spark.conf.getAll
    run_concurrently(
        spark,
        [partial(run_hour, deployment, KEY, origin) for origin in deployment.origins],
    )

    assert collect_row_counts(deployment.rollups.read(), ORIGIN) == {
        (origin,): 1 for origin in deployment.origins
    }
    assert spark.conf.getAll == original_settings


def test_staging_reads_only_target_partition(deployment):
    write_landing_file(
        deployment,
        "a.json.gz",
        [
            *[make_json_line(who=identifier) for identifier in range(50)],
            make_json_line("2024-01-05T03:00:00Z"),
        ],
    )
    run_hour(deployment, KEY, "prod-app")
    for path in get_data_file_mtimes(deployment.lake):
        if " 10%3A" not in str(path):
            path.write_text("made-up damage")

    assert (
        stage_partition(
            deployment, "2024-01-05", TEN, "prod-app", one_file=True
        ).count()
        == 50
    )
    (staged_path,) = get_data_file_mtimes(deployment.staged_rollups)
    assert (
        "aggregates/rollups/" in str(staged_path)
        and "2024-01-05 10" in str(staged_path)
        and "prod-app" in str(staged_path)
    )
    assert stage_partition(deployment, "2024-01-06", TEN, "prod-app").isEmpty()
