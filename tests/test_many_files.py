"""Tests for buckets with many small files. Edge-case bytes and corrupt gzip files are synthetic test data."""

import gzip
from dataclasses import replace
from unittest import mock

import pytest
from py4j.java_gateway import JavaMember
from pyspark.sql import functions as F

from tallyhour.execution import create_local_df, session_settings
from tallyhour.plans.backfill import run_backfill, run_schedule
from tallyhour.plans.ingest import ingest_landing
from tallyhour.schemas import BUCKET_OBJECT_SCHEMA, RAW_LINE_SCHEMA
from tallyhour.sources import files, landing, small_files
from tallyhour.sources.folders import Location
from tallyhour.sources.restore import restore_bucket
from tests.support import (
    write_landing_file,
    make_json_line,
    collect_row_counts,
    get_hourly_totals,
    parse_utc,
)

FOLDER = "some-partition/prod-app/2024-01-05"
TEN_AM = "2024-01-05 10:00:00"
ARRIVAL_TIME = parse_utc("2024-01-05 10:45:00.125")


def restore(spark, root, lines_by_key):
    objects = [
        {"file_id": n, "object_key": key, "last_modified": ARRIVAL_TIME}
        for n, key in enumerate(lines_by_key)
    ]
    lines = [
        {"file_id": n, "line_no": line_no, "line_text": text}
        for n, texts in enumerate(lines_by_key.values())
        for line_no, text in enumerate(texts, 1)
    ]
    dfs = create_local_df(spark, objects, BUCKET_OBJECT_SCHEMA), create_local_df(
        spark, lines[::-1], RAW_LINE_SCHEMA
    )
    return restore_bucket(Location(spark, root), *dfs)


def run_on_few_and_many_files(deployment, job):
    """Restore and run `job` on 200 files, then on 2200. Return the second deployment and the increase in JVM calls."""
    call_counts = []
    original_call = JavaMember.__call__

    def count_jvm_call(*args):
        call_counts[-1] += 1
        return original_call(*args)

    for file_count in (200, 2200):
        job_deployment = replace(
            deployment,
            root=deployment.path(str(file_count)),
            landing_root=deployment.path(f"{file_count}/landing"),
        )
        call_counts.append(0)
        with mock.patch.object(JavaMember, "__call__", count_jvm_call):
            restore(
                job_deployment.spark,
                job_deployment.landing_root,
                {
                    f"{FOLDER}/{n}.json.gz": [make_json_line(who=n)]
                    for n in range(file_count)
                },
            )
            job(job_deployment)
    return job_deployment, call_counts[1] - call_counts[0]


@pytest.fixture
def remote(spark, tmp_path):
    """Yield a ViewFs URI for `tmp_path` that is accessible only through Hadoop."""
    mount_table_id = tmp_path.name.encode().hex()[-60:]
    with session_settings(
        spark, {f"fs.viewfs.mounttable.v{mount_table_id}.link./data": tmp_path.as_uri()}
    ):
        yield f"viewfs://v{mount_table_id}/data"


def test_scheduled_run_avoids_per_file_jvm_calls(deployment):
    job_deployment, extra_calls = run_on_few_and_many_files(
        deployment,
        lambda job_deployment: run_schedule(
            job_deployment, parse_utc("2024-01-05 11:15"), "2024-01-05-11:00"
        ),
    )
    assert get_hourly_totals(job_deployment.rollups) == {TEN_AM: 2200}
    assert extra_calls < 500


def test_backfill_avoids_per_file_jvm_calls(deployment):
    job_deployment, extra_calls = run_on_few_and_many_files(
        deployment,
        lambda job_deployment: run_backfill(job_deployment, "2024-01-05-11:00"),
    )
    assert get_hourly_totals(job_deployment.rollups) == {TEN_AM: 2200}
    assert extra_calls < 500


def test_ingest_avoids_per_file_jvm_calls_and_records_all_files(deployment):
    job_deployment, extra_calls = run_on_few_and_many_files(deployment, ingest_landing)
    ingest_landing(job_deployment)
    assert job_deployment.lake.read().count() == 2200
    assert collect_row_counts(
        job_deployment.ingested_files.read(), "last_modified", "bad_lines"
    ) == {(ARRIVAL_TIME, 0): 2200}
    assert extra_calls < 500


def test_ingest_avoids_per_file_key_parsing_on_driver(deployment):
    for n in range(150):
        write_landing_file(deployment, f"{n}.json.gz", [make_json_line(who=n)])
    with mock.patch.object(
        landing.Folder, "of_key", wraps=landing.Folder.of_key
    ) as of_key_spy:
        ingest_landing(deployment)
    assert collect_row_counts(deployment.ingested_files.read(), *landing.FOLDER) == {
        ("prod-app", "2024-01-05"): 150
    }
    assert of_key_spy.call_count < 5


def test_large_file_is_scheduled_before_small_files(deployment, monkeypatch):
    for n in range(150):
        write_landing_file(deployment, f"{n}.json.gz", [make_json_line(who=n)])
    large_file = write_landing_file(
        deployment, "large.json.gz", [make_json_line(who=n) for n in range(500)]
    )
    monkeypatch.setattr(landing, "_SMALL_FILE_BYTES", large_file.stat().st_size - 1)

    row_counts = collect_row_counts(
        deployment.landing.lines().select(F.spark_partition_id(), "object_key")
    )
    assert row_counts[0, f"{FOLDER}/large.json.gz"] == 500 and row_counts.total() == 650


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restores_object_names_contents_and_mtimes(spark, tmp_path, remote, is_mounted):
    texts = [f"é{n}" for n in range(10)]
    contents = {
        "a 50%+.gz": texts,
        "b": ["", ""],
        "b/_DONE": [],
        "c:d": ["x"],
        ".e.crc": ["y"],
    }
    root = f"{tmp_path if is_mounted else remote}/landing"
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        restore(
            spark, root, {f"{FOLDER}/{name}": lines for name, lines in contents.items()}
        )

    folder = tmp_path / "landing" / FOLDER
    restored_paths = {
        str(path.relative_to(folder)): path
        for path in folder.rglob("[!.]*")
        if path.is_file()
    }
    assert {
        name: gzip.decompress(path.read_bytes()).decode()
        for name, path in restored_paths.items()
    } == {
        "a 50%+.gz": "\n".join(texts) + "\n",
        "renamed-object-1": "\n\n",
        "b/_DONE": "",
        "renamed-object-3": "x\n",
        "renamed-object-4": "y\n",
    }
    assert {path.stat().st_mtime for path in restored_paths.values()} == {
        ARRIVAL_TIME.timestamp()
    }


def test_repeated_restore_overwrites_files_and_leaves_no_temp_files(spark, tmp_path):
    for attempt, file_count in (("first", 30), ("second", 60)):
        restore(
            spark,
            f"{tmp_path}/landing",
            {f"{FOLDER}/{n}": [f"{attempt} {n}"] for n in range(file_count)},
        )

    restored_contents = {
        path.name: gzip.decompress(path.read_bytes())
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert restored_contents == {str(n): f"second {n}\n".encode() for n in range(60)}
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_small_file_reader_matches_default_reader(
    deployment, tmp_path, remote, monkeypatch
):
    bom = b"\xef\xbb\xbf"
    folder = tmp_path / "landing" / FOLDER
    contents = [
        b"",
        b"\n",
        b"a",
        b"a\r\n\nb\rc\n\n",
        bom,
        bom + b"\n",
        bom + b"a\n" + bom,
        b"\xff\0\n" + b"long" * 9,
    ]
    folder.mkdir(parents=True)
    for n, content in enumerate(contents):
        for name in (f"{n} 5%+.gz", f"_{n}"):
            (folder / f"{name}-zipped{name}").write_bytes(gzip.compress(content))
            (folder / f"{name}-joined{name}").write_bytes(
                gzip.compress(content[:2]) + gzip.compress(content[2:])
            )
            (folder / f"{name}-plain{name}").write_bytes(content)
    (folder / "large").write_bytes(b"many\n" * 100)

    def collect_lines(root):
        lines_df = replace(deployment, landing_root=f"{root}/landing").landing.lines()
        return collect_row_counts(
            lines_df.withColumn("line_text", lines_df.line_text.cast("binary"))
        )

    expected = collect_lines(tmp_path)
    monkeypatch.setattr(landing, "_FEW_FILES", 0)
    monkeypatch.setattr(landing, "_SMALL_FILE_BYTES", 200)
    monkeypatch.setattr(small_files, "_TEXT_BYTES", 2)
    monkeypatch.setattr(files, "_LINKS_PER_VIEW", 20)
    assert expected.total() == 11 * 6 + 100
    assert collect_lines(tmp_path) == expected
    assert collect_lines(remote) == expected


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-3],
        lambda data: data[:-8] + bytes(8),
        lambda data: data + b"made-up tail",
    ],
)
def test_corrupt_gzip_among_many_files_fails_only_its_folder(
    deployment, monkeypatch, damage
):
    monkeypatch.setattr(landing, "_FEW_FILES", 0)
    write_landing_file(deployment, "a.json.gz", [make_json_line()], day="2024-01-06")
    write_landing_file(deployment, "a.json.gz", [make_json_line()])
    path = write_landing_file(deployment, "b 1.json.gz", [make_json_line()])
    path.write_bytes(damage(path.read_bytes()))

    outcomes = [
        (result.status, result.unreadable_file) for result in ingest_landing(deployment)
    ]

    assert outcomes == [("FAILURE", f"{FOLDER}/b 1.json.gz"), ("SUCCESS", None)]
    assert deployment.lake.read().count() == 1
