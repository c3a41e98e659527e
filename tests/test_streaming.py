"""Tests for the streaming jobs across failures and restarts. The malformed lines and files are synthetic."""

import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyhour.execution import session_settings
from tallyhour.queries.extract import Extract
from tallyhour.schemas import HOUR, IDENTIFIER, RECEIVED_EVENT_SCHEMA
from tallyhour.sources import journal
from tallyhour.sources.tables import Table
from tallyhour.streaming import jobs
from tallyhour.streaming.batches import start_foreach_batch
from tests.support import (
    corrupt_other_partitions,
    get_data_file_mtimes,
    write_landing_file,
    make_event,
    make_events_df,
    failing_at,
    make_json_line,
    make_rollup_row,
    collect_row_counts,
    stage_file,
    get_hourly_totals,
    parse_utc,
)

TEN = "2024-01-05 10:00:00"
ELEVEN = "2024-01-05 11:00:00"


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends an event file and returns a stream reading one file per micro-batch."""
    source_dir = str(tmp_path / "feed")

    def add_file(*events):
        make_events_df(spark, events).coalesce(1).write.parquet(
            source_dir, mode="append"
        )
        return (
            spark.readStream.schema(RECEIVED_EVENT_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(source_dir)
        )

    return add_file


def fail_and_restart_stream(start_query, target, function_name, call=1):
    """Run a stream until an injected failure, then restart it and process the remaining input."""
    with failing_at(target, function_name, call, OSError), pytest.raises(
        StreamingQueryException
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_landing_bucket_is_ingested_exactly_once(deployment):
    def start_query():
        return jobs.start_ingest(
            deployment, deployment.landing.stream(files_per_batch=2)
        )

    write_landing_file(
        deployment, "a.json.gz", [make_json_line(who=1), make_json_line(who=1), "{oops"]
    )
    write_landing_file(
        deployment, "a.json.gz", [make_json_line(who=9)], origin="unknown"
    )
    fail_and_restart_stream(start_query, journal, "_apply_step", call=2)
    os.utime(
        write_landing_file(
            deployment,
            "old.json.gz",
            [make_json_line(who=2), make_json_line(None, who=3)],
            day="2024-02-01",
        ),
        (1, 1),
    )
    start_query().awaitTermination()
    mtimes_before = get_data_file_mtimes(deployment.lake)
    start_query().awaitTermination()

    assert get_data_file_mtimes(deployment.lake) == mtimes_before
    assert collect_row_counts(deployment.lake.read(), HOUR, IDENTIFIER) == {
        (TEN, 1): 2,
        (TEN, 2): 1,
        (None, 3): 1,
    }
    assert collect_row_counts(deployment.quarantine.read(), "line_text") == {
        ("{oops",): 1
    }


def test_rollup_accepts_late_events_and_refreshes_only_affected_hours(deployment, send):
    jobs.start_rollup(
        deployment, send(make_event(TEN), make_event(ELEVEN))
    ).awaitTermination()
    mtimes_before = get_data_file_mtimes(deployment.rollups)

    stream_df = send(make_event(TEN, received="2025-01-01"), make_event(None))
    fail_and_restart_stream(
        lambda: jobs.start_rollup(deployment, stream_df), Table, "refresh"
    )

    assert get_hourly_totals(deployment.rollups) == {TEN: 2, ELEVEN: 1}
    assert (
        len(mtimes_before.items() & get_data_file_mtimes(deployment.rollups).items())
        == 1
    )


def test_stream_with_trigger_interval_keeps_running(deployment, send):
    query = jobs.start_rollup(
        deployment, send(make_event(TEN)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        send(make_event(TEN))
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_hourly_totals(deployment.rollups) == {TEN: 2}


def test_dedup_removes_duplicates_across_restarts(deployment, send):
    distinct_events = [
        make_event(),
        make_event(None),
        make_event(source=None),
        make_event(source="-"),
        make_event(source="web{}", raw=""),
    ]
    jobs.start_dedup(
        deployment, send(*distinct_events, make_event())
    ).awaitTermination()

    stream_df = send(
        *[
            {**event, "received_at": parse_utc("2030-01-01")}
            for event in distinct_events
        ],
        make_event(who=2)
    )
    fail_and_restart_stream(
        lambda: jobs.start_dedup(deployment, stream_df), journal, "_apply_step"
    )

    expected_df = make_events_df(
        deployment.spark, [*distinct_events, make_event(who=2)]
    )
    assert collect_row_counts(
        jobs.unique_events(deployment).read(), *RECEIVED_EVENT_SCHEMA.names
    ) == collect_row_counts(expected_df)


def test_large_batch_writes_digests_once_without_shuffle_join(
    deployment, send, monkeypatch, capsys
):
    send(make_event(TEN), make_event(ELEVEN))
    stream_df = send(make_event(TEN), make_event(TEN, who=2))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        if "event_digest" in writer._df.columns:
            writer._df.explain()
            plans.append(capsys.readouterr().out)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with session_settings(
        deployment.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        jobs.start_dedup(deployment, stream_df).awaitTermination()

    assert len(plans) == 2 and not re.search(
        "SortMergeJoin|ShuffledHashJoin|REBALANCE", "".join(plans)
    )
    assert collect_row_counts(jobs.unique_events(deployment).read(), HOUR) == {
        (TEN,): 2,
        (ELEVEN,): 1,
    }


def test_dedup_splits_skewed_hours_across_tasks_and_keeps_first_delivery(
    deployment, send, monkeypatch
):
    monkeypatch.setattr(jobs, "_EVENTS_PER_TASK", 5)
    first_batch = [
        make_event(occurred_at, identifier)
        for occurred_at in (TEN, None)
        for identifier in range(30)
    ] + [make_event(ELEVEN)]
    second_batch = [
        make_event(occurred_at, identifier, event_origin="")
        for occurred_at in (TEN, None)
        for identifier in range(20)
    ]
    redelivered_events = [
        {**event, "received_at": parse_utc("2030-01-01")}
        for event in first_batch + second_batch
    ]
    table = jobs.unique_events(deployment)

    jobs.start_dedup(
        deployment, send(*first_batch, *first_batch[:1] * 50)
    ).awaitTermination()
    assert len(table.read_folder(TEN[:10], TEN, "prod-app").inputFiles()) > 1
    jobs.start_dedup(
        deployment, send(*redelivered_events, *second_batch)
    ).awaitTermination()

    assert collect_row_counts(
        table.read(), *RECEIVED_EVENT_SCHEMA.names
    ) == collect_row_counts(
        make_events_df(deployment.spark, first_batch + second_batch)
    )


def test_status_table_counts_replayed_batch_once(deployment, send):
    send(
        make_event(TEN, received="2024-01-05 11:15"),
        make_event("2038-01-01", received=TEN),
    )
    stream_df = send(make_event(TEN, received="2024-01-05 11:15:01"))

    fail_and_restart_stream(
        lambda: jobs.start_freshness(deployment, stream_df), Table, "refresh", call=2
    )

    assert collect_row_counts(jobs.origin_status(deployment).read()) == {
        ("prod-app", "web", 3, parse_utc("2024-01-05 11:15:01"), parse_utc(TEN), 1): 1
    }


def test_staged_files_are_loaded_incrementally(deployment):
    def start_query():
        return jobs.watch_stage(deployment)

    stage_file(
        deployment,
        "aggregates/rollups/a.parquet",
        [make_rollup_row(TEN, 1), make_rollup_row(TEN, 2)],
    )
    fail_and_restart_stream(start_query, journal, "_apply_step", call=2)
    stage_file(
        deployment, "aggregates/rollups/hour=10/b.parquet", [make_rollup_row(TEN, 4)]
    )
    stage_file(deployment, "aggregates/rollups/c.parquet", [make_rollup_row(TEN, "x")])
    start_query().awaitTermination()

    assert get_hourly_totals(deployment.rollups) == {TEN: 7}
    assert collect_row_counts(jobs.get_load_totals_by_partition(deployment)) == {
        (TEN, "prod-app", 2, 3, 7): 1
    }
    assert collect_row_counts(deployment.load_history.read(), "status") == {
        ("LOADED",): 2,
        ("LOAD_FAILED",): 1,
    }


def test_failed_file_is_loaded_once_after_in_place_repair(deployment):
    for count in ("x", 4):
        stage_file(
            deployment, "aggregates/rollups/a.parquet", [make_rollup_row(TEN, count)]
        )
        for _ in range(2):
            jobs.watch_stage(deployment).awaitTermination()

    assert get_hourly_totals(deployment.rollups) == {TEN: 4}
    assert collect_row_counts(deployment.load_history.read(), "status") == {
        ("LOADED",): 1,
        ("LOAD_FAILED",): 1,
    }


def test_watch_bucket_ingests_each_file_once_regardless_of_name(deployment):
    for identifier, name in enumerate(["_a.json.gz", "b.retry"]):
        write_landing_file(deployment, name, [make_json_line(who=identifier)])
        jobs.watch_bucket(deployment).awaitTermination()
    assert collect_row_counts(deployment.lake.read(), IDENTIFIER) == {(0,): 1, (1,): 1}


def test_dedup_of_late_event_reads_only_its_partition(deployment, send):
    table = jobs.unique_events(deployment)
    jobs.start_dedup(
        deployment,
        send(make_event(TEN), make_event(ELEVEN), make_event(TEN, event_origin="x")),
    ).awaitTermination()
    corrupt_other_partitions(table, TEN, "prod-app")

    jobs.start_dedup(
        deployment, send(make_event(TEN), make_event(TEN, who=2))
    ).awaitTermination()

    assert collect_row_counts(
        table.read_folder(TEN[:10], TEN, "prod-app"), IDENTIFIER
    ) == {(1,): 1, (2,): 1}


def test_extract_streams_all_rows_in_multiple_batches(spark, small_extract, tmp_path):
    extract = Extract(spark, small_extract)
    batch_sizes = {}

    def record_batch_size(batch_df, batch_id):
        batch_sizes[batch_id] = batch_df.count()

    start_foreach_batch(
        extract.stream("activity_events"), str(tmp_path), record_batch_size
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes.values()) == extract.events.count()
