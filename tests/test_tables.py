"""Tests for partitioned tables and the journal used to commit changes to them."""

import threading
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhour.execution import session_settings
from tallyhour.operators.lines import with_partition_columns
from tallyhour.schemas import (
    HOUR,
    ORIGIN,
    STAGED_ROLLUP_SCHEMA,
    WAREHOUSE_ROLLUP_SCHEMA,
)
from tallyhour.sources import journal, tables
from tallyhour.sources.folders import Location
from tallyhour.sources.journal import (
    apply_once,
    changing,
    recover,
    require_no_pending_rewrite,
)
from tests.support import (
    get_data_file_mtimes,
    make_event,
    make_events_df,
    make_rollup_row,
    make_rollups_df,
    collect_row_counts,
    stopped_at,
    get_hourly_totals,
)

TEN = "2024-01-05 10:00:00"
ELEVEN = "2024-01-05 11:00:00"
NEXT_DAY = "2024-01-06 10:00:00"


def make_hourly_counts_df(spark, counts_by_hour):
    return make_rollups_df(
        spark,
        [
            make_rollup_row(hour, event_count)
            for hour, event_count in counts_by_hour.items()
        ],
    )


def test_partition_values_round_trip_as_strings(spark, deployment):
    origins = ["prod-app", "", None, "007", "2024-01-01", "a/b=c%41 :*"]
    events = [
        make_event(hour, event_origin=origin)
        for origin in origins
        for hour in (TEN, None)
    ]
    deployment.lake.overwrite(with_partition_columns(make_events_df(spark, events)))

    assert collect_row_counts(deployment.lake.read(), HOUR, ORIGIN) == Counter(
        (hour, origin) for origin in origins for hour in (TEN, None)
    )
    for origin in origins:
        assert collect_row_counts(
            deployment.lake.read_folder("2024-01-05", TEN, origin), ORIGIN
        ) == {(origin,): 1}


def test_files_are_snappy_parquet_with_microsecond_timestamps(spark, deployment):
    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        deployment.lake.overwrite(
            with_partition_columns(make_events_df(spark, [make_event()] * 20))
        )
    (path,) = get_data_file_mtimes(deployment.lake)
    with path.open("rb") as source:
        file = pq.ParquetFile(source)
        assert (
            str(file.schema_arrow.field("occurred_at").type) == "timestamp[us, tz=UTC]"
        )
        assert file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_only_large_partitions_are_split_across_write_tasks(spark, deployment):
    skewed_timestamp_expr = (
        "timestamp_seconds(if(id % 100 = 0, id div 100 % 20 * 3600, 0)) AS occurred_at"
    )
    events_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id AS another_id", skewed_timestamp_expr
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        deployment.lake.overwrite(with_partition_columns(events_df))

    *other_file_counts, max_file_count = sorted(
        Counter(path.parent for path in get_data_file_mtimes(deployment.lake)).values()
    )
    assert max_file_count >= 4 and other_file_counts == [1] * 19
    assert deployment.lake.read().count() == 100_000


@pytest.mark.parametrize("named_folders", [tables.MAX_NAMED_FOLDERS, 1])
def test_touched_and_untouched_partitions_cover_entire_table(
    spark, deployment, monkeypatch, named_folders
):
    monkeypatch.setattr(tables, "MAX_NAMED_FOLDERS", named_folders)
    table = deployment.rollups
    table.overwrite(
        make_hourly_counts_df(spark, {TEN: 1, ELEVEN: 2, NEXT_DAY: 3, None: 4, "": 5})
    )
    batch_df = make_hourly_counts_df(spark, {TEN: 9, None: 9, "2030-01-01 00:00:00": 9})

    assert collect_row_counts(table.read_touched(batch_df), "event_count") == Counter(
        [(1,), (4,)]
    )
    assert collect_row_counts(table.read_untouched(batch_df), "event_count") == Counter(
        [(2,), (3,), (5,)]
    )
    assert not [
        file
        for file in table.read_touched(batch_df).inputFiles()
        if NEXT_DAY[:10] in file
    ]


def test_files_are_moved_concurrently(spark, deployment, monkeypatch):
    barrier = threading.Barrier(2, timeout=30)
    original_rename = Location.rename

    def rename_with_barrier(source, target):
        if "target_date" in source.name:
            barrier.wait()
        original_rename(source, target)

    monkeypatch.setattr(Location, "rename", rename_with_barrier)
    with changing(deployment.rollups) as change:
        change.append(
            deployment.rollups, make_hourly_counts_df(spark, {TEN: 1, NEXT_DAY: 2})
        )
    assert get_hourly_totals(deployment.rollups) == {TEN: 1, NEXT_DAY: 2}


def test_recovery_skips_pending_changes_for_other_origins(spark, deployment):
    table = deployment.rollups
    with stopped_at(journal, "_apply_step"), changing(
        table, origins=["prod-app"]
    ) as change:
        change.append(table, make_hourly_counts_df(spark, {TEN: 1}))
    assert get_hourly_totals(recover(table, ["something-else"])) == {}
    assert get_hourly_totals(recover(table, ["something-else", "prod-app"])) == {TEN: 1}


def test_existing_table_rejects_mismatched_layout_or_schema(deployment):
    table = deployment.rollups.create_if_absent().create_if_absent()
    for mismatched_table in (
        replace(table, layout=tables.BY_DAY),
        replace(table, schema=STAGED_ROLLUP_SCHEMA),
    ):
        with pytest.raises(ValueError, match="was created as"):
            mismatched_table.create_if_absent()


def test_catalog_table_reflects_latest_writes_in_sql(spark, deployment):
    spark.sql("CREATE DATABASE analytics")
    table = replace(
        deployment, root=str(Path(deployment.root).parent / "a b"), database="analytics"
    ).rollups
    query = "SELECT event_count FROM analytics.rollup_daily_activity"

    assert table.create_if_absent().is_empty() and spark.sql(query).isEmpty()
    assert spark.table(table.catalog_name).schema == WAREHOUSE_ROLLUP_SCHEMA
    for event_count in (1, 2):
        table.replace_folders(make_hourly_counts_df(spark, {TEN: event_count}))
        assert collect_row_counts(spark.sql(query)) == {(event_count,): 1}


@pytest.mark.parametrize(
    ("owner", "function", "call"),
    [
        pytest.param(Location, "create_text", 1, id="before the manifest"),
        pytest.param(journal, "_apply_step", 1, id="after the manifest"),
        pytest.param(Location, "create_text", 2, id="after the old rows have gone"),
        pytest.param(journal, "_apply_step", 2, id="between two steps"),
        pytest.param(Location, "rename", 2, id="amid the moves"),
        pytest.param(
            Location,
            "rename",
            3,
            id="later amid the moves, or before the manifest is closed",
        ),
        pytest.param(
            Location, "create_text", 3, id="before the change is marked as applied"
        ),
    ],
)
@pytest.mark.parametrize("keeps_old_files", [True, False], ids=["swap", "rewrite"])
def test_change_is_applied_exactly_once_for_any_crash_point(
    spark, deployment, keeps_old_files, owner, function, call
):
    table = deployment.rollups
    side_table = deployment.table("side", WAREHOUSE_ROLLUP_SCHEMA, tables.BY_DAY)
    table.overwrite(make_hourly_counts_df(spark, {TEN: 1, ELEVEN: 5}))

    def double_partition_counts(change):
        existing_df = table.read_folder("2024-01-05", TEN)
        doubled_df = existing_df.withColumn("event_count", existing_df.event_count * 2)
        if keeps_old_files:
            change.swap_folders(table, doubled_df)
        else:
            change.rewrite_folders(table, doubled_df, doubled_df)
        change.append(side_table, make_hourly_counts_df(spark, {TEN: 1, NEXT_DAY: 1}))

    with stopped_at(owner, function, call):
        apply_once(table, "doubling", double_partition_counts)
    apply_once(table, "doubling", double_partition_counts)

    assert not apply_once(table, "doubling", double_partition_counts)
    assert get_hourly_totals(table) == {TEN: 2, ELEVEN: 5}
    assert get_hourly_totals(side_table) == {TEN: 1, NEXT_DAY: 1}


def test_failed_change_leaves_no_data_files(spark, deployment):
    with pytest.raises(ZeroDivisionError), changing(deployment.rollups) as change:
        change.append(deployment.rollups, make_hourly_counts_df(spark, {TEN: 1}))
        raise ZeroDivisionError
    assert not list(Path(deployment.root).rglob("part-*"))


def test_reader_allows_pending_append_and_rejects_pending_rewrite(spark, deployment):
    table = deployment.rollups
    with stopped_at(journal, "_apply_step"), changing(table) as change:
        change.append(table, make_hourly_counts_df(spark, {TEN: 1}))
    assert get_hourly_totals(require_no_pending_rewrite(table)) == {}
    assert get_hourly_totals(recover(table)) == {TEN: 1}

    with stopped_at(journal, "_apply_step"), changing(table) as change:
        change.swap_folders(table, make_hourly_counts_df(spark, {TEN: 2}))
    with pytest.raises(RuntimeError, match="being rewritten"):
        require_no_pending_rewrite(table)
    assert get_hourly_totals(require_no_pending_rewrite(recover(table))) == {TEN: 2}
