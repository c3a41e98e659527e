"""Tests for loading real Parquet files by column name. Corrupt files are synthetic test data."""

from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pytest

from tallyhour.deployment import EVENTS_TABLE, ROLLUP_TABLE
from tallyhour.plans.loading import overwrite_partitions, load_stage
from tallyhour.schemas import (
    HOUR,
    IDENTIFIER,
    ORIGIN,
    PARTITIONED_EVENT_SCHEMA,
    WAREHOUSE_ROLLUP_SCHEMA,
)
from tallyhour.sources import journal
from tallyhour.sources.stage import EVENT_FILE_PATTERN, ROLLUP_FILE_PATTERN
from tallyhour.sources.tables import BY_DAY, BY_PARTITION, FLAT
from tests.support import (
    make_rollup_row,
    make_rollups_df,
    collect_row_counts,
    stage_file,
    stopped_at,
    get_hourly_totals,
    parse_utc,
)

TEN = "2024-01-05 10:00:00"
ELEVEN = "2024-01-05 11:00:00"


def stage_rollup(deployment, name, rows, **options):
    return stage_file(deployment, f"aggregates/rollups/{name}.parquet", rows, **options)


def load(deployment, table_name=ROLLUP_TABLE):
    return load_stage(deployment, deployment.stage, ROLLUP_FILE_PATTERN, table_name)


def test_columns_are_matched_by_name_case_insensitively(deployment):
    stage_rollup(
        deployment, "plain", [make_rollup_row(TEN, 1), make_rollup_row(TEN, 1)]
    )
    columns = [
        "extra",
        "EVENT_COUNT",
        "event_count",
        "Occurred_At_Hour_UTC",
        " event_type",
        IDENTIFIER,
    ]
    stage_rollup(
        deployment,
        "odd 50%+",
        pa.table([[[1]], [Decimal(10**30)], ["x"], [ELEVEN], ["view"], [5]], columns),
    )
    stage_file(deployment, "elsewhere/unmatched.parquet", [make_rollup_row()])

    loaded_df = load(deployment).read()

    assert loaded_df.schema == WAREHOUSE_ROLLUP_SCHEMA
    assert collect_row_counts(
        loaded_df, HOUR, IDENTIFIER, "event_type", "event_count"
    ) == {
        (TEN, "1", "click", 1): 2,
        (ELEVEN, "5", None, 10**30): 1,
    }


def test_invalid_files_are_skipped_entirely_and_recorded_in_load_history(deployment):
    stage_rollup(deployment, "good", [make_rollup_row(TEN, 1)])
    stage_rollup(
        deployment,
        "bad_count",
        [make_rollup_row(TEN, count) for count in "1234x6y"],
        row_group_size=2,
    )
    stage_rollup(deployment, "text", [make_rollup_row()]).write_text(
        "no Parquet at all"
    )
    corrupt_path = stage_rollup(
        deployment,
        "torn",
        [make_rollup_row(TEN, count) for count in range(4)],
        row_group_size=2,
    )
    corrupt_path.write_bytes(b"PAR1" + b"\xff" * 40 + corrupt_path.read_bytes()[44:])

    assert get_hourly_totals(load(deployment)) == {TEN: 1}
    assert collect_row_counts(
        deployment.load_history.read(),
        "file_path",
        "status",
        "outcome",
        "first_error_row",
    ) == {
        ("aggregates/rollups/good.parquet", "LOADED", "loadable", None): 1,
        ("aggregates/rollups/bad_count.parquet", "LOAD_FAILED", "bad_value", 5): 1,
        ("aggregates/rollups/text.parquet", "LOAD_FAILED", "unreadable", None): 1,
        ("aggregates/rollups/torn.parquet", "LOAD_FAILED", "unreadable", None): 1,
    }


def test_file_is_loaded_once_per_table_unless_rewritten(deployment):
    stage_rollup(deployment, "a", [make_rollup_row(TEN, 1)])
    with stopped_at(journal, "_apply_step", call=2):
        load(deployment)
    assert get_hourly_totals(load(deployment)) == {TEN: 1}
    assert get_hourly_totals(load(deployment, "trial_copy")) == {TEN: 1}

    stage_rollup(deployment, "a", [make_rollup_row(ELEVEN, 2)])
    assert get_hourly_totals(load(deployment)) == {TEN: 1, ELEVEN: 2}


def test_load_fails_if_file_is_corrupted_after_validation(deployment, monkeypatch):
    path = stage_rollup(deployment, "a", [make_rollup_row()])
    original_append = journal.Change.append

    def corrupt_then_append(*args):
        path.write_text("no Parquet any more")
        original_append(*args)

    monkeypatch.setattr(journal.Change, "append", corrupt_then_append)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(deployment)
    assert deployment.rollups.is_empty() and deployment.load_history.is_empty()


def test_events_are_loaded_from_typed_and_string_columns(deployment):
    occurred_at = parse_utc("2024-01-05 10:30:00.000001")
    stage_file(
        deployment,
        "events/raw/typed.parquet",
        [{IDENTIFIER: 2.5, "occurred_at": occurred_at, "raw": {"ms": 5}}],
    )
    stage_file(
        deployment,
        "events/raw/text.parquet",
        [{IDENTIFIER: "true", "occurred_at": "2024-01-05", "x": b"\xff"}],
    )
    stage_file(
        deployment,
        "events/raw/too_large.parquet",
        [{IDENTIFIER: 1}, {IDENTIFIER: 2**31}],
    )

    loaded_df = load_stage(
        deployment, deployment.stage, EVENT_FILE_PATTERN, EVENTS_TABLE
    ).read()

    assert loaded_df.schema == PARTITIONED_EVENT_SCHEMA
    assert collect_row_counts(loaded_df, IDENTIFIER, "occurred_at", "raw") == {
        (2, occurred_at, '{"ms":5}'): 1,
        (1, parse_utc("2024-01-05"), None): 1,
    }


@pytest.mark.parametrize(
    "options", [{}, {"use_deprecated_int96_timestamps": True}], ids=["int64", "int96"]
)
def test_timestamps_of_any_precision_are_read_as_utc(deployment, options):
    occurred_at = parse_utc("2024-01-05 10:30:00.250")
    for unit in ("ms", "us", "ns"):
        timestamps = {"occurred_at": occurred_at, HOUR: parse_utc(TEN)}
        table = pa.table(
            {
                name: pa.array([timestamp], pa.timestamp(unit))
                for name, timestamp in timestamps.items()
            }
        )
        stage_file(deployment, f"events/raw/{unit}.parquet", table, **options)

    table = load_stage(
        deployment, deployment.stage, EVENT_FILE_PATTERN, EVENTS_TABLE
    ).read()

    assert collect_row_counts(table, "occurred_at", HOUR) == {(occurred_at, TEN): 3}


def test_loads_hidden_files_but_skips_uncommitted_files(deployment):
    for i, name in enumerate(["_a", ".b/c", "_temporary/0/d", ".spark-staging-1/e"]):
        stage_rollup(deployment, name, [make_rollup_row(TEN, 10**i)])
    assert get_hourly_totals(load(deployment)) == {TEN: 11}


def test_rejects_path_as_table_name(deployment):
    with pytest.raises(ValueError, match="not a table name"):
        load(deployment, "../lake")


@pytest.mark.parametrize(
    "layout", [BY_PARTITION, BY_DAY, FLAT], ids=["by partition", "by day", "flat"]
)
def test_overwrite_replaces_only_matching_partitions(spark, deployment, layout):
    table = replace(deployment, rollup_layout=layout).rollups
    unaffected_rows = [
        make_rollup_row(ELEVEN, 2),
        make_rollup_row(ELEVEN, 2),
        make_rollup_row(None, 3),
        make_rollup_row(TEN, 4, event_origin=None),
    ]
    table.overwrite(
        make_rollups_df(
            spark,
            [
                make_rollup_row(TEN, 1),
                make_rollup_row(TEN, 1, event_type="gone"),
                *unaffected_rows,
            ],
        )
    )

    overwrite_partitions(table, make_rollups_df(spark, [make_rollup_row(TEN, 9)]))
    overwrite_partitions(table, make_rollups_df(spark, []))

    assert collect_row_counts(table.read(), HOUR, ORIGIN, "event_count") == {
        (TEN, "prod-app", 9): 1,
        (ELEVEN, "prod-app", 2): 2,
        (None, "prod-app", 3): 1,
        (TEN, None, 4): 1,
    }
