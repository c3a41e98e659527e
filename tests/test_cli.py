"""End-to-end tests for the CLI. The malformed lines are synthetic."""

import pytest

from tallyhour.cli import main
from tallyhour.plans.shredding import read_payload_table
from tallyhour.queries.registry import QUERIES
from tallyhour.session import get_object_store_settings
from tallyhour.streaming.jobs import origin_status, unique_events
from tests.support import (
    get_data_file_mtimes,
    write_landing_file,
    make_json_line,
    make_rollup_row,
    make_rollups_df,
    get_hourly_totals,
)

TEN = "2024-01-05 10:00:00"
ELEVEN = "2024-01-05 11:00:00"
PARTITION_ARGS = [
    "--first-key",
    "2024-01-05-11:00",
    "--last-key",
    "2024-01-05-12:00",
    "--origins",
    "prod-app",
]


@pytest.fixture
def run(deployment):
    return lambda command, *options: main(
        [command, "--root", deployment.root, *options]
    )


def test_rejected_folder_exits_nonzero_and_backfill_recovers(deployment, run, capsys):
    write_landing_file(deployment, "a.json.gz", ["{oops"])
    assert run("run-hour", "--key", "2024-01-05-11:00", "--origin", "prod-app") == 1
    assert run("run-hour", "--origin", "prod-app") == 0
    assert run("report", "quarantine_bad_lines", *PARTITION_ARGS) == 0
    assert "{oops" in capsys.readouterr().out

    write_landing_file(
        deployment, "a.json.gz", [make_json_line(TEN), make_json_line(ELEVEN)]
    )
    assert (
        run("backfill", *PARTITION_ARGS)
        == run("status", *PARTITION_ARGS)
        == run("purge-canceled", "--apply")
        == 0
    )
    assert get_hourly_totals(deployment.rollups) == {TEN: 1, ELEVEN: 1}
    assert capsys.readouterr().out == "prod-app\tdone\t2\n"


@pytest.mark.parametrize(
    ("ingest", "load"), [("ingest", "load"), ("stream-ingest", "stream-load")]
)
def test_ingest_stage_and_load_can_run_separately(deployment, run, ingest, load):
    write_landing_file(
        deployment,
        "a.json.gz",
        [
            make_json_line(TEN),
            make_json_line(TEN),
            make_json_line("2024-01-05 12:00:00"),
        ],
    )
    assert run(ingest) == run("stage", *PARTITION_ARGS) == run(load) == 0
    assert get_hourly_totals(deployment.rollups) == {TEN: 2}


def test_maintenance_commands_process_appended_events(deployment, run):
    for count, command in enumerate(
        ["catch-up", "refresh-stale", "repair", "replay", "upsert"], 1
    ):
        write_landing_file(deployment, f"{count}.json.gz", [make_json_line(TEN)])
        assert run("append") == run(command, *PARTITION_ARGS) == 0
        assert get_hourly_totals(deployment.rollups) == {TEN: count}

    assert run("compact", "--since", "2024-01-05") == run("rebuild") == 0
    for origins in (["prod-app"], ["prod-app", "something-else"]):
        assert run("shred", "--day", "2024-01-05", "--origins", *origins) == 0
    assert len(get_data_file_mtimes(deployment.lake)) == 1
    assert [row.ms for row in read_payload_table(deployment, "click").collect()] == [
        5
    ] * 5
    assert get_hourly_totals(deployment.rollups) == {TEN: 5}


def test_schedule_ingest_files_erase_and_retire_commands(deployment, run):
    write_landing_file(
        deployment, "a.json.gz", [make_json_line(TEN), make_json_line(TEN, who=2)]
    )
    write_landing_file(
        deployment, "a.json.gz", [make_json_line(ELEVEN)], origin="PROD-APP"
    )
    assert (
        run("schedule", "--first-key", "2024-01-05-11:00", "--origins", "prod-app") == 0
    )
    assert (
        run(
            "ingest-files",
            "--origin",
            "prod-app",
            "some-partition/PROD-APP/2024-01-05/a.json.gz",
        )
        == 0
    )
    assert (
        run("erase", "2")
        == run("retire", "--before", "2024-01-06")
        == run("compact-log")
        == 0
    )
    assert get_hourly_totals(deployment.rollups) == {TEN: 1, ELEVEN: 1}
    assert not get_data_file_mtimes(deployment.lake)


def test_rebuild_requires_flag_to_drop_other_origins(spark, deployment, run):
    deployment.rollups.overwrite(
        make_rollups_df(spark, [make_rollup_row(ELEVEN, event_origin="something-else")])
    )
    write_landing_file(deployment, "a.json.gz", [make_json_line(TEN)])

    with pytest.raises(SystemExit, match="something-else"):
        run("rebuild", "--origins", "prod-app")
    assert get_hourly_totals(deployment.rollups) == {ELEVEN: 1}

    assert run("rebuild", "--drop-other-origins", "--origins", "prod-app") == 0
    assert get_hourly_totals(deployment.rollups) == {TEN: 1}


def test_streaming_jobs_read_directly_from_landing_bucket(deployment, run):
    write_landing_file(
        deployment,
        "a.json.gz",
        [make_json_line(TEN), make_json_line(TEN), make_json_line(None), "{oops"],
    )
    assert run("stream-rollup") == run("stream-dedup") == run("stream-freshness") == 0
    assert get_hourly_totals(deployment.rollups) == {TEN: 2}
    assert unique_events(deployment).read().count() == 2
    assert origin_status(deployment).read().first().event_count == 3


def test_lists_and_runs_queries(spark, small_extract, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        main(
            [
                "query",
                "partition_grid",
                "--data",
                small_extract,
                "--output",
                str(tmp_path / "grid"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "grid")).count() == 720 * 4


@pytest.mark.parametrize(
    "arguments",
    [
        ["run-hour", "--origin", "unknown"],
        ["run-hour", "--origin", "prod-app", "--key", "2024-02-30-01:00"],
        [
            "backfill",
            "--first-key",
            "2024-01-02-00:00",
            "--last-key",
            "2024-01-01-00:00",
        ],
    ],
)
def test_invalid_arguments_exit_with_code_2(tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--root", str(tmp_path)])
    assert exc_info.value.code == 2


def test_object_store_settings_exclude_credentials():
    # The secret key is a dummy value.
    settings = get_object_store_settings(
        {"AWS_REGION": "eu-west-1", "AWS_SECRET_ACCESS_KEY": "made-up"}
    )
    assert list(settings.values()) == ["eu-west-1"]
    assert list(get_object_store_settings({}).values()) == ["us-east-1"]
