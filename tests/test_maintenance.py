"""Tests for replays, repairs, merges, rebuilds and compaction. Invalid lines are synthetic test data."""

from collections import Counter
from datetime import date
from unittest import mock

import pytest

from tallyhour.operators.lines import with_partition_columns
from tallyhour.plans.compaction import compact
from tallyhour.plans.maintenance import (
    LineCounts,
    merge_batch,
    get_rebuild_quarantine,
    rebuild_rollups,
    repair,
    replay,
    upsert,
)
from tallyhour.queries.upkeep import compact_event_lake
from tallyhour.schemas import HOUR, RUN_TIMESTAMP
from tallyhour.sources import journal
from tallyhour.sources.folders import Location
from tests.support import (
    as_multiset,
    corrupt_other_partitions,
    get_data_file_mtimes,
    write_landing_file,
    make_event,
    make_events_df,
    make_json_line,
    make_rollup_row,
    make_rollups_df,
    collect_row_counts,
    run_sql,
    stopped_at,
    get_hourly_totals,
)

TEN = "2024-01-05 10:00:00"
ELEVEN = "2024-01-05 11:00:00"
NOON = "2024-01-05 12:00:00"
OLD_TIMESTAMP = make_rollup_row()[RUN_TIMESTAMP]


def test_replay_rewrites_only_affected_partitions(spark, deployment):
    table = deployment.rollups
    table.overwrite(
        make_rollups_df(
            spark,
            [
                make_rollup_row(TEN, 5),
                make_rollup_row(TEN, 5),
                make_rollup_row(ELEVEN, 7),
            ],
        )
    )
    mtimes_before = get_data_file_mtimes(table)

    run_timestamp = replay(table, make_events_df(spark, [make_event(TEN)]))

    assert collect_row_counts(table.read(), HOUR, "event_count", RUN_TIMESTAMP) == {
        (TEN, 1, run_timestamp): 1,
        (ELEVEN, 7, OLD_TIMESTAMP): 1,
    }
    assert len(mtimes_before.items() & get_data_file_mtimes(table).items()) == 1


def test_repair_replays_only_mismatched_partitions(spark, deployment):
    table = deployment.rollups
    table.overwrite(
        make_rollups_df(
            spark,
            [
                make_rollup_row(TEN),
                make_rollup_row(TEN),
                make_rollup_row(ELEVEN),
                make_rollup_row(None),
            ],
        )
    )
    events_df = make_events_df(
        spark, [make_event(TEN), make_event(ELEVEN), make_event(NOON)]
    )

    assert collect_row_counts(repair(table, events_df), HOUR, "verdict") == {
        (TEN, "over"): 1,
        (NOON, "lake_only"): 1,
    }
    assert get_hourly_totals(table) == {TEN: 1, ELEVEN: 1, NOON: 1, None: 1}
    assert (ELEVEN, OLD_TIMESTAMP) in collect_row_counts(
        table.read(), HOUR, RUN_TIMESTAMP
    )
    assert repair(table, events_df).isEmpty()


def test_upsert_matches_on_grain_and_timestamps_only_changed_rows(spark, deployment):
    existing_rows = [
        make_rollup_row(TEN, 1, another_id=device_id) for device_id in ("1", None, "3")
    ] + [make_rollup_row(ELEVEN, 1)]
    deployment.rollups.overwrite(make_rollups_df(spark, existing_rows))
    events_df = make_events_df(
        spark,
        [make_event(TEN, another_id=device_id) for device_id in (1, None, None, 4)],
    )

    assert collect_row_counts(
        upsert(deployment, events_df),
        "another_id",
        "event_count",
        "previous_count",
        "merge_action",
    ) == {
        ("1", 1, 1, "unchanged"): 1,
        (None, 2, 1, "updated"): 1,
        ("3", 1, 1, "kept"): 1,
        ("4", 1, None, "inserted"): 1,
        ("7", 1, 1, "kept"): 1,
    }
    merged_rows = deployment.rollups.read().collect()
    assert {
        row.another_id for row in merged_rows if row[RUN_TIMESTAMP] != OLD_TIMESTAMP
    } == {None, "4"}

    mtimes_before = get_data_file_mtimes(deployment.rollups)
    assert set(collect_row_counts(upsert(deployment, events_df), "merge_action")) == {
        ("unchanged",),
        ("kept",),
    }
    assert get_data_file_mtimes(deployment.rollups) == mtimes_before

    with stopped_at(journal, "_apply_step", call=2):
        upsert(deployment, events_df.union(events_df))
    assert set(
        collect_row_counts(
            upsert(deployment, events_df.union(events_df)), "merge_action"
        )
    ) == {("unchanged",), ("kept",)}
    assert collect_row_counts(
        deployment.rollups.read(), "another_id", "event_count"
    ) == Counter([("1", 2), (None, 4), ("3", 1), ("4", 2), ("7", 1)])


def test_merge_batch_is_idempotent_and_rewrites_only_affected_partitions(
    spark, deployment
):
    table = deployment.rollups
    assert merge_batch(
        table,
        "first",
        make_events_df(spark, [make_event(TEN), make_event(ELEVEN), make_event(None)]),
    )
    mtimes_before = get_data_file_mtimes(table)
    late_events_df = make_events_df(
        spark, [make_event(TEN, received="2024-03-01"), make_event(NOON)]
    )

    with stopped_at(Location, "create_text", call=2):
        merge_batch(table, "late/1", late_events_df)
    assert not merge_batch(table, "late/1", late_events_df)

    assert collect_row_counts(table.read(), HOUR, "event_count") == {
        (TEN, 2): 1,
        (ELEVEN, 1): 1,
        (NOON, 1): 1,
    }
    assert len(mtimes_before.items() & get_data_file_mtimes(table).items()) == 1


def test_merging_late_event_reads_one_partition_and_writes_it_once(spark, deployment):
    table = deployment.rollups
    merge_batch(
        table,
        "first",
        make_events_df(
            spark,
            [make_event(TEN), make_event(ELEVEN), make_event(TEN, event_origin="x")],
        ),
    )
    corrupt_other_partitions(table, TEN, "prod-app")

    with mock.patch.object(
        journal, "write_folders", wraps=journal.write_folders
    ) as write_spy:
        merge_batch(table, "late", make_events_df(spark, [make_event(TEN)]))

    assert write_spy.call_count == 1
    assert collect_row_counts(
        table.read_folder(TEN[:10], TEN, "prod-app"), "event_count"
    ) == {(2,): 1}


def test_rebuild_accounts_for_every_input_line(spark, deployment):
    deployment.rollups.overwrite(make_rollups_df(spark, [make_rollup_row(NOON, 99)]))
    write_landing_file(
        deployment,
        "a.json.gz",
        [make_json_line(TEN), make_json_line(None), " ", "{oops\t"],
    )
    write_landing_file(
        deployment,
        "a.json.gz",
        [make_json_line(TEN), make_json_line(ELEVEN)],
        day="2024-01-09",
    )

    assert rebuild_rollups(deployment) == LineCounts(
        read=6, blank=1, quarantined=1, without_time=1, counted=3
    )
    assert get_hourly_totals(deployment.rollups) == {TEN: 2, ELEVEN: 1}
    assert collect_row_counts(
        get_rebuild_quarantine(deployment).read(), "object_key", "reason", "line_text"
    ) == {("some-partition/prod-app/2024-01-05/a.json.gz", "malformed", "{oops\t"): 1}

    write_landing_file(
        deployment, "a.json.gz", [make_json_line(TEN), make_json_line(TEN)]
    )
    rebuild_rollups(deployment)
    assert get_hourly_totals(deployment.rollups) == {TEN: 3, ELEVEN: 1}
    assert get_rebuild_quarantine(deployment).read().isEmpty()


@pytest.fixture
def fragmented_lake(spark, deployment):
    """Build a lake with three files each in the 10:00 and null-hour partitions, and one in the 11:00 partition."""
    with journal.changing(deployment.lake) as change:
        for extra_events in ([make_event(ELEVEN)], [], []):
            events = [
                *[make_event(TEN, identifier) for identifier in range(20)],
                make_event(None),
                *extra_events,
            ]
            change.append(
                deployment.lake, with_partition_columns(make_events_df(spark, events))
            )
    return deployment.lake


def test_compaction_preserves_rows_and_skips_single_file_partitions(fragmented_lake):
    expected_rows = collect_row_counts(fragmented_lake.read())
    mtimes_before = get_data_file_mtimes(fragmented_lake)

    with stopped_at(journal, "_apply_step"):
        compact(fragmented_lake, rows_per_file=40)
    compact(fragmented_lake, rows_per_file=40)

    mtimes_after = get_data_file_mtimes(fragmented_lake)
    assert collect_row_counts(fragmented_lake.read()) == expected_rows
    assert len(mtimes_before) == 7 and len(mtimes_after) <= 4
    assert len(mtimes_before.items() & mtimes_after.items()) == 1


def test_compaction_skips_partitions_before_since_date(fragmented_lake):
    assert collect_row_counts(
        compact(fragmented_lake, since=date(2024, 1, 6)), HOUR, "file_count"
    ) == {(None, 3): 1}
    assert len(get_data_file_mtimes(fragmented_lake)) == 5


def test_compaction_keeps_original_files_on_row_count_mismatch(
    fragmented_lake, monkeypatch
):
    mtimes_before = get_data_file_mtimes(fragmented_lake)
    original_swap = journal.Change.swap_folders
    monkeypatch.setattr(
        journal.Change,
        "swap_folders",
        lambda change, table, df: original_swap(change, table, df.limit(5)),
    )
    with pytest.raises(RuntimeError, match="nothing was dropped"):
        compact(fragmented_lake)
    assert get_data_file_mtimes(fragmented_lake) == mtimes_before


@pytest.mark.parametrize("extract", ["awkward_extract", "empty_extract"])
def test_compaction_report_matches_source_events(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    report = compact_event_lake(spark, data_dir).toArrow()
    reference_sql = """SELECT strftime(occurred_at, '%Y-%m-%d %H:00:00'), event_origin, count(*),
        count(DISTINCT received_at::DATE) FROM activity_events GROUP BY ALL"""

    assert as_multiset(report.select(range(4))) == as_multiset(
        run_sql(data_dir, reference_sql)
    )
    assert all(
        row["files_before"] >= row["arrival_days"] and row["files_after"] == 1
        for row in report.to_pylist()
    )
