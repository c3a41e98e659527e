"""Tests for ingesting landing files into the lake. Invalid lines are synthetic test data."""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallyhour.execution import session_settings
from tallyhour.plans.ingest import (
    append_deliveries,
    ingest_files,
    ingest_folders,
    ingest_landing,
)
from tallyhour.schemas import HOUR, IDENTIFIER, ORIGIN
from tallyhour.sources import journal, landing
from tallyhour.sources.landing import Folder
from tests.support import (
    get_data_file_mtimes,
    write_landing_file,
    make_json_line,
    collect_row_counts,
    stopped_at,
)

TEN_AM = "2024-01-05 10:00:00"


def test_invalid_folder_is_rejected_without_blocking_others(deployment):
    payload = {"z": [1, {"é": "\U0001f600"}], "a": None}
    write_landing_file(
        deployment,
        "a.json.gz",
        [make_json_line(raw=payload), make_json_line(None, raw=payload)],
        day="2024-01-09",
    )
    write_landing_file(
        deployment, "a.json.gz", [make_json_line()], origin="something-else"
    )
    write_landing_file(
        deployment,
        "b.json.gz",
        [make_json_line(who="x"), make_json_line("soon")],
        origin="something-else",
    )
    write_landing_file(deployment, "a.json.gz", [make_json_line()], origin="unknown")
    write_landing_file(deployment, "a.json.gz", [make_json_line()], day="20240105")

    ingest_landing(deployment)

    lake_df = deployment.lake.read()
    assert collect_row_counts(lake_df, HOUR, ORIGIN) == {
        (TEN_AM, "prod-app"): 1,
        (None, "prod-app"): 1,
    }
    assert collect_row_counts(lake_df, "raw") == {
        (json.dumps(payload, separators=(",", ":"), ensure_ascii=False),): 2
    }
    assert collect_row_counts(
        deployment.run_log.read(), "location", "status", "total_target_files", "detail"
    ) == {
        ("some-partition/prod-app/2024-01-09/", "SUCCESS", 1, None): 1,
        (
            "some-partition/something-else/2024-01-05/",
            "FAILURE",
            2,
            "bad lines: 1 bad_identifier, 1 bad_time",
        ): 1,
    }


def test_rerun_overwrites_only_affected_partitions(deployment):
    write_landing_file(deployment, "a.json.gz", [make_json_line(who=1)])
    write_landing_file(
        deployment, "a.json.gz", [make_json_line(who=2)], origin="something-else"
    )
    ingest_landing(deployment)
    mtimes_before = get_data_file_mtimes(deployment.lake)

    write_landing_file(deployment, "a.json.gz", [make_json_line(who=3)])
    ingest_folders(deployment, [Folder("prod-app", date(2024, 1, 5))])

    assert collect_row_counts(deployment.lake.read(), IDENTIFIER) == {(2,): 1, (3,): 1}
    assert (
        len(mtimes_before.items() & get_data_file_mtimes(deployment.lake).items()) == 1
    )


def test_empty_bucket_is_logged_as_skipped(deployment):
    assert ingest_landing(deployment) == []
    assert collect_row_counts(
        deployment.run_log.read(), "status", "total_target_files"
    ) == {("SKIPPED", 0): 1}
    assert append_deliveries(deployment) == 0


def test_per_folder_ingest_with_reruns_matches_full_ingest(deployment):
    folders = [Folder("prod-app", date(2024, 1, day)) for day in (5, 6)]
    write_landing_file(
        deployment, "a.json.gz", [make_json_line(who=1), make_json_line(None, who=1)]
    )
    path_to_delete = write_landing_file(
        deployment,
        "gone.json.gz",
        [
            make_json_line(who=9),
            make_json_line(None, who=9),
            make_json_line("2030-01-01", who=9),
        ],
    )
    write_landing_file(
        deployment,
        "a.json.gz",
        [make_json_line(who=2), make_json_line(None, who=2)],
        day="2024-01-06",
    )
    for folder in reversed(folders):
        ingest_folders(deployment, [folder])

    path_to_delete.unlink()
    write_landing_file(deployment, "b.json.gz", [make_json_line(who=3)])
    with stopped_at(journal, "_apply_step", call=4):
        ingest_folders(deployment, folders[:1])
    ingest_folders(deployment, folders[1:])

    reference_deployment = replace(deployment, root=deployment.path("together"))
    ingest_landing(reference_deployment)
    assert collect_row_counts(deployment.lake.read()) == collect_row_counts(
        reference_deployment.lake.read()
    )
    assert collect_row_counts(reference_deployment.lake.read(), IDENTIFIER) == {
        (1,): 2,
        (2,): 2,
        (3,): 1,
    }


def test_rerun_with_new_file_does_not_rewrite_existing_files(deployment):
    write_landing_file(deployment, "a.json.gz", [make_json_line(who=1)])
    ingest_landing(deployment)
    mtimes_before = get_data_file_mtimes(deployment.lake)

    write_landing_file(deployment, "b.json.gz", [make_json_line(who=2)])
    ingest_landing(deployment)

    assert mtimes_before.items() < get_data_file_mtimes(deployment.lake).items()
    assert collect_row_counts(deployment.lake.read(), IDENTIFIER) == {(1,): 1, (2,): 1}


def test_reads_all_files_regardless_of_name(deployment):
    names = [
        "a.json.gz",
        "_b.json.gz",
        ".c.json.gz",
        "d.json.gz.retry",
        "_e/f",
        "g 50%+[1].GZ",
        "plain.json.gz",
    ]
    paths = [
        write_landing_file(deployment, name, [make_json_line(who=identifier)])
        for identifier, name in enumerate(names)
    ]
    paths[-1].write_text(make_json_line(who=len(names) - 1))
    paths[0].with_name("_SUCCESS").touch()

    ingest_landing(deployment)

    expected = {
        (f"some-partition/prod-app/2024-01-05/{name}", identifier): 1
        for identifier, name in enumerate(names)
    }
    assert (
        collect_row_counts(deployment.lake.read(), "object_key", IDENTIFIER) == expected
    )
    assert collect_row_counts(
        deployment.run_log.read(), "status", "total_target_files"
    ) == {("SUCCESS", len(names) + 1): 1}


def test_ingest_preserves_numeric_literals(deployment):
    payload = '{"price":12345678901234567.89,"huge":1e400,"zero":-0,"text":"1.50","list":[0.10,2E-7]}'
    write_landing_file(
        deployment,
        "a.json.gz",
        [f'{{"{IDENTIFIER}":2.50000000000000001,"event_type":1.50,"raw":{payload}}}'],
    )
    ingest_landing(deployment)
    assert collect_row_counts(
        deployment.lake.read(), IDENTIFIER, "event_type", "raw"
    ) == {(3, "1.50", payload): 1}


@pytest.mark.parametrize("name", ["a 1.json.gz", "_a.retry"])
def test_truncated_gzip_is_not_partially_ingested(deployment, name):
    path = write_landing_file(
        deployment, name, [make_json_line(who=identifier) for identifier in range(5000)]
    )
    path.write_bytes(path.read_bytes()[:-100])
    with session_settings(
        deployment.spark, {"spark.sql.files.ignoreCorruptFiles": "true"}
    ):
        (result,) = ingest_landing(deployment)
    assert (result.status, result.unreadable_file) == (
        "FAILURE",
        result.folder.prefix + name,
    )
    assert deployment.lake.is_empty()


def test_ingest_files_is_idempotent_and_reads_only_listed_files(deployment):
    paths = write_landing_file(
        deployment, "a", [make_json_line(who=1)]
    ), write_landing_file(deployment, "_b", [make_json_line(who=2)], origin="Prod-App")
    keys = [str(path.relative_to(deployment.landing_root)) for path in paths]
    paths[1].with_name("cut.json.gz").write_bytes(paths[1].read_bytes()[:-5])

    for _ in range(2):
        assert ingest_files(deployment, keys + keys, "prod-app").status == "SUCCESS"
    ingest_landing(deployment)
    ingest_files(deployment, keys[:1], "something-else")

    assert collect_row_counts(deployment.lake.read(), ORIGIN, IDENTIFIER) == {
        ("prod-app", 1): 1,
        ("prod-app", 2): 1,
        ("something-else", 1): 1,
    }


def test_ingest_files_rejects_invalid_batch_and_skips_empty_batch(deployment):
    paths = (
        write_landing_file(deployment, "a", [make_json_line()]),
        write_landing_file(deployment, "b", ["{oops"]),
        write_landing_file(deployment, "c", []),
    )
    ingest_files(
        deployment,
        [str(path.relative_to(deployment.landing_root)) for path in paths],
        "prod-app",
    )
    ingest_files(deployment, [], "prod-app")

    assert deployment.lake.is_empty()
    assert collect_row_counts(
        deployment.run_log.read(), "status", "total_target_files"
    ) == {("FAILURE", 3): 1, ("SKIPPED", 0): 1}


@pytest.mark.parametrize(
    ("key", "error"), [("../outside", ValueError), ("absent", FileNotFoundError)]
)
def test_ingest_files_raises_for_keys_not_in_bucket(deployment, key, error):
    Path(deployment.landing_root).mkdir(parents=True)
    with pytest.raises(error):
        ingest_files(deployment, [key], "prod-app")


def test_large_file_is_repartitioned_for_parallel_parsing(deployment, monkeypatch):
    monkeypatch.setattr(landing, "_LARGE_FILE_BYTES", 100)
    write_landing_file(
        deployment,
        "large.json.gz",
        [make_json_line(who=identifier) for identifier in range(1000)],
    )
    partition_counts = collect_row_counts(
        deployment.landing.lines().selectExpr("spark_partition_id()")
    )
    assert partition_counts.total() == 1000
    assert len(partition_counts) == deployment.spark.sparkContext.defaultParallelism


def test_deliveries_are_appended_exactly_once_after_interruption(deployment):
    write_landing_file(
        deployment, "first.json.gz", [make_json_line(who=1), make_json_line(who=1)]
    )
    assert append_deliveries(deployment) == 1
    mtimes_before = get_data_file_mtimes(deployment.lake)

    write_landing_file(
        deployment,
        "late 50%+.json.gz",
        [make_json_line(who=2), "{oops", ""],
        day="2024-01-08",
    )
    with stopped_at(journal, "_apply_step", call=2):
        append_deliveries(deployment)

    assert append_deliveries(deployment) == 0
    assert collect_row_counts(deployment.lake.read(), HOUR, IDENTIFIER) == {
        (TEN_AM, 1): 2,
        (TEN_AM, 2): 1,
    }
    assert mtimes_before.items() <= get_data_file_mtimes(deployment.lake).items()
    assert collect_row_counts(
        deployment.quarantine.read(), "object_key", "reason", "line_text"
    ) == {
        (
            "some-partition/prod-app/2024-01-08/late 50%+.json.gz",
            "malformed",
            "{oops",
        ): 1
    }


def test_append_does_not_reread_ingested_files(deployment):
    ingested_path = write_landing_file(
        deployment, "first.json.gz", [make_json_line(who=1)]
    )
    append_deliveries(deployment)
    ingested_path.write_text("no archive any more")
    os.utime(ingested_path, (1, 1))

    write_landing_file(deployment, "second.json.gz", [make_json_line(who=2)])

    assert append_deliveries(deployment) == 1
    assert collect_row_counts(deployment.lake.read(), IDENTIFIER) == {(1,): 1, (2,): 1}
